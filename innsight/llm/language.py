"""Language identification with bit-sliced Bloom filters of byte n-grams.

Training counts the four-byte sequences of every language and puts each
language's usual ones into its Bloom filter. The filters are bit-sliced: one
table holds, at each position, the set of languages that have set it, so a few
look-ups return all languages that know an n-gram. A text is in the language
that knows most of its n-grams, after subtracting the false hits that a filter
as full as that language's gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.text import byte_slices, saved

UNKNOWN = "und"
LEAST_SHARE = 2e-5
"""An n-gram is usual in a language if it makes up this share of its n-grams, which bounds their number."""
LEAST_RATIO = 0.05
"""... and is at least this often as frequent as in the language where it is most frequent."""
TABLE_BITS = 20
HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)

# Bytes as the filters see them: ASCII letters in lower case, all other ASCII a space, the rest as it is.
_SEEN = np.array([ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 32 for b in range(128)]
                 + list(range(128, 256)), dtype=np.uint8)


def n_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All four-byte sequences without two spaces in a row, and how many come before each text (and the end)."""
    padded = pc.binary_join_element_wise(pa.scalar(b" "), texts.cast(pa.binary()).fill_null(b""), pa.scalar(b" "), b"")
    offsets = np.frombuffer(padded.buffers()[1], dtype=np.int32)[padded.offset:padded.offset + len(padded) + 1]
    seen = _SEEN[np.frombuffer(padded.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    if len(seen) < 4:
        return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
    wide = seen.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    space = seen == 32
    twice = space[:-1] & space[1:]
    good = ~(twice[:-2] | twice[1:-1] | twice[2:])
    return grams[good], np.concatenate(([0], np.cumsum(good)))[np.minimum(offsets, len(good))]


@dataclass(frozen=True)
class LanguageFilter:
    languages: list[str]
    """Most frequent first: the earlier of two that know a text equally well is taken."""
    table: np.ndarray
    """Sets of languages as bits, one row of 64-bit words per position."""
    false_rate: np.ndarray

    @classmethod
    def of(cls, languages: list[str], language: np.ndarray, grams: np.ndarray) -> LanguageFilter:
        """Filters holding ``grams[i]`` for the language numbered ``language[i]``."""
        table = np.zeros((1 << TABLE_BITS, -(-max(1, len(languages)) // 64)), dtype=np.uint64)
        full = np.zeros(len(languages))
        for k in range(len(languages)):
            at = np.unique(_positions(grams[language == k]))
            table[at, k // 64] |= np.uint64(1 << k % 64)
            full[k] = len(at) / len(table)
        return cls(languages, table, full ** len(HASHES))

    def known(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of n-grams per text, and of those that each language knows, corrected for false hits."""
        grams, first = n_grams(texts)
        total = np.diff(first).astype(float)
        hits = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(total)
        for word in range(self.table.shape[1] if len(full) else 0):
            sets = self.table[:, word]
            both = np.bitwise_and.reduce([sets[p] for p in _positions(grams)])
            for k in range(64 * word, min(64 * word + 64, len(self.languages))):
                bit = (both >> np.uint64(k % 64) & np.uint64(1)).astype(np.int32)
                hits[full, k] = np.add.reduceat(bit, first[:-1][full])
        return total, np.maximum(0, hits - total[:, None] * self.false_rate) / (1 - self.false_rate)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of the language of each text (-1: unknown) and the share of n-grams it knows."""
        language, score = np.full(len(texts), -1), np.zeros(len(texts))
        if not self.languages:
            return language, score
        at = 0
        for part in byte_slices(texts):
            total, known = self.known(part)
            best = known.argmax(axis=1)
            language[at:at + len(part)] = best
            score[at:at + len(part)] = np.clip(known[np.arange(len(part)), best] / np.maximum(total, 1), 0, 1)
            at += len(part)
        silent = ~pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        language[silent], score[silent] = -1, 0
        return language, score


def _positions(grams: np.ndarray) -> list[np.ndarray]:
    wide = grams.astype(np.uint64) + np.uint64(1)
    return [(wide * h >> np.uint64(64 - TABLE_BITS)).astype(np.int64) for h in HASHES]


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """Filters from all rows of ``docs`` with a language; counts are made and added up on the executors."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch.column(0), batch.column(1)):
                for lang in pc.unique(part[1]):
                    grams, _ = n_grams(part[0].filter(pc.equal(part[1], lang)))
                    gram, n = np.unique(grams, return_counts=True)
                    yield pa.record_batch([pa.array([lang.as_py()] * len(gram), pa.string()),
                                           pa.array(gram.astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    known = docs.select(text_col, lang_col).where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = saved(known.mapInArrow(counted, "lang string, gram long, n long")
                   .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    shares = shares.where(F.col("share") >= LEAST_SHARE)
    most = shares.groupBy("gram").agg(F.max("share").alias("most"))
    usual = shares.join(most, "gram").where(F.col("share") >= LEAST_RATIO * F.col("most")).select("lang", "gram").toPandas()
    known = set(usual["lang"])
    languages = [r["lang"] for r in totals.orderBy(F.desc("total"), "lang").collect() if r["lang"] in known]
    number = {lang: k for k, lang in enumerate(languages)}
    return LanguageFilter.of(languages, usual["lang"].map(number).to_numpy(dtype=np.int64),
                             usual["gram"].to_numpy(dtype=np.int64).astype(np.uint32))


def identify_languages(docs: DataFrame, model: LanguageFilter, text_col: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with ``into``: a struct of ``lang`` and ``score``, from the text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if nothing was learned. A text too short for an n-gram any language
    knows gets the language with most training text, with score 0. A column
    named like ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.table, model.false_rate))

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        model = LanguageFilter(*shared.value)
        language, score = model.predict(texts)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        return pa.StructArray.from_arrays([pa.array(names[language], pa.string()), pa.array(score)],
                                          names=["lang", "score"])

    return docs.withColumn(into, identify(F.col(text_col)))
