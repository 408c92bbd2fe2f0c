"""A log table of what each micro-batch of a stream emitted, and its compaction.

Micro-batch ``n`` owns the folder ``batch_id=n``; a replayed one overwrites it,
so every micro-batch is in the log once. Streams leave many small files that
way. :meth:`BatchLog.compact` copies them into few large ones. Readers switch
to these at the moment one small record of the merge is committed; a merge that
was stopped before has no record and is never read. Merged folders stay in
place, so reads that began earlier can finish; remove them when none is left.

A micro-batch that is replayed after it was merged leaves a record too, and is
read from its own folder again until the next merge takes it in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from innsight.sources.snapshots import snapshot_path

MERGES, REPLAYS, MERGED = "_merges", "_replays", "_merged"


class BatchLog:
    """A ``foreachBatch`` function appending each micro-batch's rows to a log table under ``root``."""

    def __init__(self, root: str, partitions: int | None = None):
        self.root = root.rstrip("/")
        self.partitions = partitions

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = batch.coalesce(self.partitions) if self.partitions else batch
        out.write.mode("overwrite").parquet(snapshot_path(self.root, batch_id))
        if batch_id <= self._newest_merge(batch.sparkSession)[1]:
            self._record(batch.sparkSession, REPLAYS, [(uuid.uuid4().hex, int(batch_id))], "replay string, batch_id long")

    def _record(self, spark: SparkSession, kind: str, rows: list[tuple], schema: str) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{self.root}/{kind}")

    def _records(self, spark: SparkSession, kind: str) -> list[tuple]:
        try:
            return [tuple(r) for r in spark.read.parquet(f"{self.root}/{kind}").collect()]
        except AnalysisException:
            return []

    def _newest_merge(self, spark: SparkSession) -> tuple[str | None, int, list[str]]:
        """Folder of the newest merge, the last micro-batch in it, and the replays it took in."""
        return max(self._records(spark, MERGES), key=lambda m: (m[1], len(m[2])), default=(None, -1, []))

    def _batches(self, spark: SparkSession) -> dict[int, str]:
        """The folder of every micro-batch."""
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/batch_id=*")
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
        paths = [str(f.getPath()) for f in found or []]
        return {int(p.rsplit("=", 1)[1]): p for p in paths}

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All logged rows, with their ``batch_id``."""
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        merge, last, taken_in = self._newest_merge(spark)
        replayed = [n for r, n in self._records(spark, REPLAYS) if r not in taken_in] if merge else []
        paths = [p for n, p in self._batches(spark).items() if n > last or n in replayed]
        rows = (spark.read.schema(full).option("basePath", self.root).parquet(*paths) if paths
                else spark.createDataFrame([], full))
        if merge is None:
            return rows
        merged = spark.read.schema(full).parquet(f"{self.root}/{MERGED}/{merge}")
        return rows.unionByName(merged.where(~F.col("batch_id").isin(replayed)) if replayed else merged)

    def compact(self, spark: SparkSession, schema: T.StructType) -> None:
        """Merge the files of all micro-batches so far into few.

        May run beside the stream and its readers, one run at a time. What it
        does when stopped halfway, or run again, changes no row.
        """
        batches = self._batches(spark)
        replays = [r for r, _ in self._records(spark, REPLAYS)]
        last = max(batches, default=-1)
        if (last, len(replays)) <= (self._newest_merge(spark)[1], len(self._newest_merge(spark)[2])):
            return
        merge = uuid.uuid4().hex
        rows = self.read(spark, schema).where(F.col("batch_id") <= last)
        rows.hint("rebalance").write.parquet(f"{self.root}/{MERGED}/{merge}")
        self._record(spark, MERGES, [(merge, last, replays)], "merge string, last long, replays array<string>")
