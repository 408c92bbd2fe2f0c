"""Turning counted rows back into individual rows, spread across tasks.

Jobs pre-aggregate repeated rows into one row with a count before shuffling.
When a result needs one row per original row again, :func:`repeat_rows`
regenerates them. A count can be huge (one key may hold a large share of all
rows), so the rows are regenerated in chunks, and the chunks of one key are
hashed to different tasks before they are expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 1 << 16


def repeat_rows(df: DataFrame, count_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Each row repeated ``count_col`` times (rows with a count below 1 vanish)."""
    n = F.col(count_col)
    chunks = (
        df.where(n >= 1)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / F.lit(chunk_rows)).cast("long"))))
        .withColumn("_len", F.least(F.lit(chunk_rows).cast("long"), n - F.col("_chunk") * F.lit(chunk_rows)))
    )
    # Only the chunk descriptors move; each task then expands its own chunks.
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    return (spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_len"))))
            .drop("_chunk", "_len", "_i"))
