"""Weather streams: running daily means per geohash cell, and hotels joined to them.

Daily means are a complete-mode aggregate of sums and counts. After every
micro-batch the whole result, filtered to means above zero, is saved as a
snapshot (so a group whose mean fell to zero or below disappears) and can be
published as keyed messages carrying the micro-batch id. Hotel messages are
joined as a stream to the newest complete snapshot, read as a static table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from innsight.functions.messages import decode, encode
from innsight.operators.weather import daily_means, daily_sums, decode_hotels, decode_weather, hotel_weather, with_reading
from innsight.schemas import DAILY_WEATHER, HOTEL_WEATHER
from innsight.sources.batch_log import BatchLog
from innsight.sources.files import AVRO
from innsight.sources.snapshots import SnapshotSink, read_newest_snapshot, snapshot_path
from innsight.sources.topics import Topic, as_records, publish, read_topic
from innsight.streaming.runner import start

PUBLISHED_DAILY = T.StructType(DAILY_WEATHER.fields + [T.StructField("batch_id", T.LongType())])


class DailyWeatherSink(SnapshotSink):
    """Saves the daily means of each micro-batch as a snapshot and, when a topic
    is given, publishes every group as a message keyed by geohash."""

    def __init__(self, root: str, topic: Topic | None = None, keep: int | None = None):
        super().__init__(root, fmt=AVRO, prepare=daily_means, keep=keep)
        self.topic = topic

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            super().__call__(batch, batch_id)
            if self.topic is not None:
                means = daily_means(batch).withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
                publish(as_records(means, encode("weatherDate", "geoHash", "averageTemperature", "batch_id"),
                                   key=F.encode(F.col("geoHash"), "UTF-8")), self.topic)
        finally:
            batch.unpersist()


def start_daily_weather(spark: SparkSession, weather_records: DataFrame, checkpoint: str, snapshots: str,
                        topic: Topic | None = None, available_now: bool = True,
                        keep: int | None = None) -> StreamingQuery:
    """Running daily means over a stream of weather message records; the newest ``keep`` snapshots stay."""
    sums = daily_sums(decode_weather(weather_records, keep=()))
    writer = sums.writeStream.outputMode("complete").foreachBatch(DailyWeatherSink(snapshots, topic, keep))
    return start(writer, checkpoint, available_now=available_now)


def read_daily_weather(spark: SparkSession, snapshots: str) -> DataFrame:
    """The newest complete daily-weather snapshot."""
    return read_newest_snapshot(spark, snapshots, DAILY_WEATHER)


WEATHER_SUMS = T.StructType([
    T.StructField("geoHash", T.StringType()), T.StructField("weather_date", T.StringType()),
    T.StructField("reading_sum", T.DoubleType()), T.StructField("reading_count", T.LongType()),
    T.StructField("sent_until", T.TimestampType())])


def start_weather_changes(spark: SparkSession, weather_records: DataFrame, checkpoint: str, log: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running daily means that write only what a micro-batch changed.

    Each micro-batch logs the new sums of the cells and days it brought a
    temperature for. :func:`read_weather_changes` makes changes of them, and
    :func:`read_changed_weather` the means as they are now.
    """
    readings = with_reading(decode_weather(weather_records, keep=("timestamp",))).where(F.col("reading").isNotNull())
    sums = daily_sums(readings, F.max("timestamp").alias("sent_until"))
    return start(sums.writeStream.outputMode("update").foreachBatch(BatchLog(log)), checkpoint, available_now=available_now)


SET, WITHDRAWN = "set", "withdrawn"


def read_weather_changes(spark: SparkSession, log: str) -> DataFrame:
    """What every micro-batch changed: ``batch_id, sent_until, weatherDate, geoHash, change, averageTemperature``.

    A mean above zero is ``set``; one that no longer is, is ``withdrawn`` and
    null. ``sent_until`` is the newest message time seen for the cell and day.
    """
    in_order = Window.partitionBy("geoHash", "weather_date").orderBy("batch_id")
    mean = F.col("reading_sum") / F.col("reading_count")
    steps = BatchLog(log).read(spark, WEATHER_SUMS).withColumn("mean", mean).withColumn("before", F.lag("mean").over(in_order))
    warm = F.col("mean") > 0
    return steps.where(warm | (F.col("before") > 0)).select(
        "batch_id", "sent_until", F.col("weather_date").alias("weatherDate"), "geoHash",
        F.when(warm, SET).otherwise(WITHDRAWN).alias("change"), F.when(warm, F.col("mean")).alias("averageTemperature"))


def read_changed_weather(spark: SparkSession, log: str) -> DataFrame:
    """The daily means after the last micro-batch."""
    newest = F.max_by(F.struct("reading_sum", "reading_count"), "batch_id").alias("newest")
    rows = BatchLog(log).read(spark, WEATHER_SUMS).groupBy("geoHash", "weather_date").agg(newest)
    return daily_means(rows.select("geoHash", "weather_date", "newest.*"))


def read_published_daily(spark: SparkSession, topic: Topic, last_batch_only: bool = True) -> DataFrame:
    """Published daily-weather messages decoded: ``weatherDate, geoHash,
    averageTemperature, key, batch_id``; only the last micro-batch's by default.

    A micro-batch that was replayed after a failure published its messages
    again; of messages equal in batch, cell and day, one is returned."""
    msgs = read_topic(spark, topic).select(
        decode(PUBLISHED_DAILY).alias("m"), F.col("key").cast("string").alias("key"))
    out = msgs.select("m.weatherDate", "m.geoHash", "m.averageTemperature", "key", "m.batch_id")
    out = out.dropDuplicates(["batch_id", "geoHash", "weatherDate"])
    if last_batch_only:
        last = out.agg(F.max("batch_id")).first()[0]
        out = out.where(F.col("batch_id") == F.lit(last))
    return out


def start_hotel_weather(spark: SparkSession, hotel_records: DataFrame, daily: DataFrame, checkpoint: str,
                        out: str, available_now: bool = True) -> StreamingQuery:
    """Hotel messages joined as a stream to static daily means, appended to an Avro folder.

    The file sink's log and the checkpoint make the append exactly once across restarts.
    """
    hotels = decode_hotels(hotel_records, with_geohash=True, keep=())
    writer = hotel_weather(hotels, daily).writeStream.outputMode("append").format(AVRO)
    return start(writer, checkpoint, available_now=available_now, path=out)


class NewestDailyJoin:
    """A ``foreachBatch`` function joining each micro-batch of hotel messages to the
    newest daily-weather snapshot committed when the micro-batch runs.

    The rows of micro-batch ``n`` go to ``batch_id=n`` under ``out``, overwritten
    when the micro-batch is replayed, so each message is joined once.
    """

    def __init__(self, snapshots: str, out: str):
        self.snapshots = snapshots
        self.out = out.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        daily = read_daily_weather(batch.sparkSession, self.snapshots)
        (hotel_weather(batch, daily).write.mode("overwrite").format(AVRO)
         .save(snapshot_path(self.out, batch_id)))


def start_hotel_weather_newest(spark: SparkSession, hotel_records: DataFrame, snapshots: str, checkpoint: str,
                               out: str, available_now: bool = True,
                               processing_time: str | None = None) -> StreamingQuery:
    """Hotel messages joined, micro-batch by micro-batch, to the newest daily snapshot.

    Unlike :func:`start_hotel_weather`, whose static side is fixed when the query
    starts, a query left running picks up every daily snapshot committed since.
    """
    hotels = decode_hotels(hotel_records, with_geohash=True, keep=())
    writer = hotels.writeStream.foreachBatch(NewestDailyJoin(snapshots, out))
    return start(writer, checkpoint, available_now=available_now, processing_time=processing_time)


def read_hotel_weather_batches(spark: SparkSession, out: str) -> DataFrame:
    """All rows written by :func:`start_hotel_weather_newest`."""
    return (spark.read.schema(HOTEL_WEATHER).format(AVRO).load(out)
            .select(*HOTEL_WEATHER.fieldNames()))
