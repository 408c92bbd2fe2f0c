"""Message topics, read bounded or as a stream, and published to.

A topic is either a Kafka topic (``servers`` set) or a folder of message-record
files with the columns a Kafka source delivers (key, value, topic, partition,
offset, timestamp, timestampType). Message encoding lives in
:mod:`innsight.functions.messages`, apart from the transport, so the same
decoding serves both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from innsight.schemas import MESSAGE_RECORD
from innsight.session import checkpoint_root


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: a Kafka topic on ``servers``, or a folder of record files.

    ``files`` narrows a folder to the record files, or folders of them, whose
    names match the glob, for a topic kept as one table beside others. Messages
    published to a folder are dealt over ``partitions``.
    """

    name: str
    path: str | None = None
    servers: str | None = None
    files: str | None = None
    partitions: int = 4

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None


def _records_at(topic: Topic) -> str:
    """Where the record files are: a pattern if ``files`` is set, as file streams take a lone file only that way."""
    return f"{topic.path.rstrip('/')}/{{{topic.files}}}" if topic.files else topic.path


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """All messages of the topic from the earliest offset, as a bounded table."""
    if topic.is_kafka:
        return (spark.read.format("kafka")
                .option("kafka.bootstrap.servers", topic.servers)
                .option("subscribe", topic.name)
                .option("startingOffsets", "earliest")
                .option("endingOffsets", "latest")
                .load())
    return spark.read.schema(MESSAGE_RECORD).parquet(_records_at(topic))


def read_topic_stream(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from the earliest offset.

    ``max_per_trigger`` bounds a micro-batch: offsets per trigger for Kafka,
    files per trigger for a record folder (files are taken oldest first).
    """
    if topic.is_kafka:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", topic.servers)
                  .option("subscribe", topic.name)
                  .option("startingOffsets", "earliest"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_RECORD)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(_records_at(topic))


def as_records(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """Rows as message records: binary ``key`` (null when not given) and ``value``."""
    k = key.cast("binary") if key is not None else F.lit(None).cast("binary")
    return df.select(k.alias("key"), value.cast("binary").alias("value"))


def publish(records: DataFrame, topic: Topic) -> None:
    """Append message records (``key``, ``value``) to the topic.

    In a folder, messages continue the offsets of their partition without gaps,
    and their timestamp is later than those of all earlier messages. Messages
    with equal keys go to the same partition. One publisher at a time.
    """
    if topic.is_kafka:
        (records.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", topic.servers)
         .option("topic", topic.name)
         .save())
        return
    spark = records.sparkSession
    ends, newest = _ends(spark, topic)
    now = F.greatest(F.current_timestamp(), F.timestamp_micros(F.lit(newest + 1000)))
    (_numbered(records.select("key", "value"), topic.partitions, ends)
     .select("key", "value", F.lit(topic.name).alias("topic"), "partition", "offset", now.alias("timestamp"),
             F.lit(0).alias("timestampType"))
     .write.mode("append").parquet(topic.path))


def _ends(spark: SparkSession, topic: Topic) -> tuple[dict[int, int], int]:
    """The next offset of every partition, and the newest timestamp in microseconds since 1970."""
    try:
        last = (read_topic(spark, topic).groupBy("partition")
                .agg(F.max("offset"), F.unix_micros(F.max("timestamp"))).collect())
    except AnalysisException:  # nothing was published yet
        last = []
    return {p: offset + 1 for p, offset, _ in last if p is not None}, max((t for *_, t in last if t is not None), default=0)


def _numbered(records: DataFrame, partitions: int, ends: dict[int, int]) -> DataFrame:
    """Records with their ``partition`` and ``offset``.

    Each task's share of a partition is numbered by itself, behind the shares
    of the tasks before it, so no task has to see a whole partition.
    """
    checkpoint_root(records.sparkSession)
    dealt = F.pmod(F.xxhash64(F.coalesce("key", "value")), F.lit(partitions)).cast("int")
    rows = records.withColumns({"partition": dealt, "task": F.spark_partition_id(), "row": F.monotonically_increasing_id()}).checkpoint()
    before = Window.partitionBy("partition").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = F.lit([ends.get(p, 0) for p in range(partitions)]).cast("array<long>")[F.col("partition")]
    shares = (rows.groupBy("partition", "task").agg(F.count(F.lit(1)).alias("n"))
              .select("partition", "task", (first + F.coalesce(F.sum("n").over(before), F.lit(0))).alias("first")))
    place = F.row_number().over(Window.partitionBy("partition", "task").orderBy("row"))
    return rows.withColumn("place", place).join(shares, ["partition", "task"]).withColumn("offset", F.col("first") + F.col("place") - 1)
