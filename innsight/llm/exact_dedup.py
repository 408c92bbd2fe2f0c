"""Exact duplicates: one document of each group of equal texts stays.

Equal texts are combined three times: within each task, then per salted
digest, then over the salts. Rows meet because their digests are equal, but
only whole texts that are equal are combined. A text that makes up a third of
the corpus is one row per task after the first step, so no task ever gathers
its copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.text import ascii_lower, free_name, row_hash, saved

SALTS = 16


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of ``text`` with A-Z lower-cased; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS,
                    digest=text_digest) -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with all their columns.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty. The row with the largest id stays; null ids come last, and rows
    with the same id are told apart by a hash of all their columns. An empty
    table stays empty. ``digest`` only brings candidates together: texts with
    equal digests but different content both stay.
    """
    key, tie, salt = (free_name(docs, n) for n in ("_digest", "_tie", "_salt"))
    rows = docs.withColumns({key: digest(F.col(text_col)), tie: row_hash(docs)})
    rows = rows.withColumn(salt, F.pmod(F.col(tie), F.lit(salts)))
    schema = rows.schema

    def combined(df: DataFrame) -> DataFrame:
        ordered = df.sortWithinPartitions(key, F.col(id_col).desc_nulls_last(), tie)
        return ordered.mapInArrow(lambda batches: _first_of_equal(batches, key, text_col), schema)

    for step in (lambda df: df, lambda df: df.repartition(key, salt), lambda df: df.repartition(key)):
        rows = combined(step(rows))
    return rows.drop(key, tie, salt)


def _first_of_equal(batches: Iterable[pa.RecordBatch], key: str, text: str) -> Iterator[pa.RecordBatch]:
    """The first row of each distinct text; rows come sorted by digest."""
    last, first, seen = None, None, []
    for batch in batches:
        texts = batch.column(text).cast(pa.binary())
        keep = np.ones(batch.num_rows, dtype=bool)
        for i, digest in enumerate(batch.column(key).to_pylist()):
            if digest != last:
                last, first, seen = digest, texts[i], []
                continue
            if not seen:
                seen = [_content(first)]
            content = _content(texts[i])
            if content in seen:
                keep[i] = False
            else:
                seen.append(content)
        yield batch if keep.all() else batch.filter(pa.array(keep))


def _content(text: pa.Scalar) -> bytes:
    return (text.as_py() or b"").lower()


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS,
                     digest=text_digest) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Groups are those of :func:`drop_duplicates`. A row is ``kept`` if its id
    is that of the row that stays, so rows delivered twice under one id all
    show ``kept``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    stay = drop_duplicates(rows, "id", "text", salts, digest)
    stay = saved(stay.select(F.col("id").alias("keep_id"), digest(F.col("text")).alias("digest"),
                             text_digest(F.col("text")).alias("content")))
    clashing = saved(stay.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest"))
    members = rows.select("id", digest(F.col("text")).alias("digest"))
    by = ["digest"]
    if not clashing.isEmpty():
        members = rows.select("id", digest(F.col("text")).alias("digest"), text_digest(F.col("text")).alias("content"))
        by = ["digest", "content"]
    sizes = members.groupBy(*by).agg(F.count("*").alias("group_size"))
    groups = stay.select("keep_id", *by).join(sizes, by)
    return members.join(groups, by).select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
