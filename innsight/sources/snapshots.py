"""Replay-safe snapshot sink for complete-mode streaming aggregates.

After each micro-batch the whole current result is written as one snapshot
folder ``batch_id=<id>``. A replayed micro-batch overwrites its own snapshot
instead of appending a second copy. Once the snapshot is fully written, its id
is appended to a small commit log; readers take the newest committed id, so a
partially written snapshot is never read and an empty committed snapshot reads
as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from innsight.sources.files import AVRO

COMMITS = "_commits"


def snapshot_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


class SnapshotSink:
    """A ``foreachBatch`` function saving each micro-batch's full result as a snapshot.

    ``prepare`` turns the aggregate state into the published rows (a final
    projection or filter that must see the whole result). With ``keep``, only
    that many of the snapshots this sink has written stay, the newest always;
    keep at least two if jobs read them while the stream runs.
    """

    def __init__(self, root: str, fmt: str = AVRO, prepare=None, partitions: int | None = None,
                 keep: int | None = None):
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.prepare = prepare
        self.partitions = partitions
        self.keep = keep
        self.written: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.prepare(batch) if self.prepare is not None else batch
        if self.partitions:
            out = out.coalesce(self.partitions)
        out.write.mode("overwrite").format(self.fmt).save(snapshot_path(self.root, batch_id))
        spark = batch.sparkSession
        (spark.createDataFrame([(int(batch_id),)], "batch_id long")
         .withColumn("committed_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(f"{self.root}/{COMMITS}"))
        self.written = [i for i in self.written if i != batch_id] + [batch_id]
        while self.keep and len(self.written) > self.keep:
            _remove(spark, snapshot_path(self.root, self.written.pop(0)))


def _remove(spark: SparkSession, folder: str) -> None:
    """Delete ``folder`` in whatever store it is in."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def newest_snapshot_id(spark: SparkSession, root: str) -> int | None:
    """The newest committed snapshot id, or None when nothing was committed yet."""
    try:
        commits = spark.read.parquet(f"{root.rstrip('/')}/{COMMITS}")
    except AnalysisException:
        return None
    return commits.agg(F.max("batch_id")).first()[0]


def read_newest_snapshot(spark: SparkSession, root: str, schema: T.StructType,
                         fmt: str = AVRO) -> DataFrame:
    """The rows of the newest committed snapshot; empty when none was committed."""
    latest = newest_snapshot_id(spark, root)
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(snapshot_path(root, latest))
