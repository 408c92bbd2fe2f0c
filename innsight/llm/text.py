"""Text and working-table helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from innsight.session import checkpoint_root, new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
"""A word: a run of characters other than ASCII white space."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged.

    ``lower`` does just that, and fast, when the text is pure ASCII (as many
    bytes as characters); ``translate`` handles the rest.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later steps read the files, so they neither recompute ``df`` nor depend on
    the executors that made it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read back: like :func:`saved`, but far smaller."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


FILE_PART_BITS = 14
"""Rows of a file that :func:`file_order` keeps in one part, in bits."""


def file_order(docs: DataFrame) -> Column | None:
    """The place of each row in the files that ``docs`` was read from: a struct of ``part`` and ``row``.

    Files sort by name, so a table that was written in order keeps it. None if
    ``docs`` doesn't come straight from files.
    """
    try:
        file = docs.metadataColumn("_metadata")
        part = F.concat_ws("/", file["file_path"], F.lpad(F.shiftright(file["row_index"], FILE_PART_BITS).cast("string"), 12, "0"))
        order = F.struct(part.alias("part"), file["row_index"].alias("row"))
        docs.select(order).schema  # fails here without files
    except AnalysisException:
        return None
    return order


def row_hash(df: DataFrame) -> Column:
    """A long that tells rows of ``df`` apart, whatever their order; map columns are left out."""
    return F.xxhash64(*[F.col(f"`{f.name}`") for f in df.schema if "map<" not in f.dataType.simpleString()])


def byte_slices(texts: pa.Array, *others: pa.Array, size: int = 2 << 20) -> Iterator:
    """``texts`` in runs of about ``size`` bytes (one longer text is a run of its own), others cut alike.

    Bounds the memory of array operations whatever the batch size.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, side="right")))
        parts = [a.slice(start, stop - start) for a in (texts, *others)]
        yield parts if others else parts[0]
        start = stop
