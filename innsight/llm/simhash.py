"""Near duplicates by SimHash fingerprints that differ in a few bits.

Fingerprints are searched with vantage-point trees. A tree node measures the
Hamming distance to a vantage fingerprint and splits at the median; by the
triangle inequality a link can cross the split only from a ring as wide as the
search radius, so the ring is copied to the far side and each leaf (a shard)
finds its pairs alone and exactly.

One tree over all 64 bits would copy most points at every split, because
distances between unrelated texts crowd around 32. So there is one tree per
band of bits. Two fingerprints at most ``max_bits`` apart differ in at most
``max_bits // bands`` bits of some band, which is the radius of that band's
tree; with ``max_bits + 1`` bands it is 0 and nothing is copied. Only a shard
that a single band value overfills is split further over all 64 bits, with
the full radius and its overlap.

The more fingerprints there are, the more bits a band must have to keep its
shards small. So the bits are cut into more blocks for larger tables, and a
band is every choice of all but ``max_bits`` blocks: fingerprints that differ
in ``max_bits`` bits agree on at least one. The trees come from a bounded
sample and stay small however large the table is; where they would leave a
shard too full, it is dealt out further by the value of its band, on which
linked fingerprints agree.

Many fingerprints that are all close to each other can't be told apart by any
tree. A shard that they crowd is cut into blocks, and every pair of blocks is
compared in a group of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.components import connected_components, join_roots
from innsight.llm.text import free_name, row_hash, saved

SHINGLE_WORDS = 4
MAX_BITS = 4
SHARD_ROWS = 2048
"""Fingerprints per shard that the trees aim for."""
SAMPLE_ROWS = 65536
"""Fingerprints the trees are built from; every fingerprint is searched."""
MOST_LEAVES = 1024
"""Leaves that the trees of a forest aim for at most, together."""
OVERLAP_LEVELS = 6
"""Levels of splits that copy points; deeper ones would copy more than they part."""
CROWDED = 8192
"""Fingerprints compared in one group; larger shards are cut into blocks."""
MOST_BANDS = 126
HASH_SEED = 42
ALL_BITS = (1 << 64) - 1
BLOCK_BYTES = 1 << 20


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of ``text``: a bit is 1 if set in over half of its shingles' hashes.

    Shingles are ``words`` words in a row, repeats included; a shorter text is
    one shingle, and a text without words has fingerprint 0.
    """
    ones, total = np.zeros(64, dtype=np.int64), 0
    for hashes in _shingle_hashes(text.lower(), words):
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _shingle_hashes(text: bytes, words: int) -> Iterator[list[int]]:
    """Hashes of all shingles, in blocks, so a very long text takes little memory."""
    carried: list[bytes] = []
    found = False
    for block in _blocks(text):
        carried += block.split()
        if len(carried) >= words:
            found = True
            yield _hashes(carried, words)
            carried = carried[len(carried) - words + 1:]
    if carried and not found:
        yield [xxhash.xxh64_intdigest(b" ".join(carried), HASH_SEED)]


def _blocks(text: bytes) -> Iterator[bytes]:
    """``text`` cut at white space into blocks of about BLOCK_BYTES."""
    start, space = 0, re.compile(rb"[\x20\x09-\x0D]")
    while len(text) - start > BLOCK_BYTES and (cut := space.search(text, start + BLOCK_BYTES)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:] if start else text


def _hashes(words: list[bytes], size: int) -> list[int]:
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:len(words) - size + 1].tolist(),
                                                          ends[size - 1:].tolist())]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, tie, fp)`` per row: its id, a hash of the whole row, and its fingerprint as a long."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        out = np.fromiter((fingerprint(t.as_py() or b"", words) for t in texts.cast(pa.binary())),
                          dtype=np.uint64, count=len(texts))
        return pa.array(out.view(np.int64))

    return docs.select(F.col(id_col).alias("id"), row_hash(docs).alias("tie"), simhash(F.col(text_col)).alias("fp"))


def band_masks(rows: int, max_bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> list[int]:
    """Bands of bits, one of which any two fingerprints at most ``max_bits`` apart have in common.

    There are as few as keep ``rows`` evenly spread fingerprints in shards of
    ``shard_rows``, and never more than ``MOST_BANDS``, beyond which copying costs more
    than larger shards.
    """
    masks: list[int] = []
    for blocks in range(max_bits + 1, max(65, max_bits + 2)):
        cuts = [64 * k // blocks for k in range(blocks + 1)]
        parts = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
        if masks and comb(blocks, max_bits) > MOST_BANDS:
            break
        masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
        if rows <= shard_rows << min(m.bit_count() for m in masks):
            break
    return masks


class VantageForest:
    """One vantage-point tree per band of bits, over a sample of fingerprints.

    ``bands`` cuts the bits into that many bands; by default they are those of
    :func:`band_masks`.
    """

    def __init__(self, sample: np.ndarray, rows: int, max_bits: int = MAX_BITS, bands: int | None = None,
                 shard_rows: int = SHARD_ROWS):
        self.max_bits, self.leaves = max_bits, 0
        if bands:
            cuts = np.linspace(0, 64, bands + 1).astype(int).tolist()
            masks, radius = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])], max_bits // bands
        else:
            masks, radius = band_masks(rows, max_bits, shard_rows), 0
        wanted = shard_rows * len(sample) / max(rows, 1)
        self.least = max(8, wanted, len(sample) * len(masks) / MOST_LEAVES)
        self.deals = max(1, round(self.least / wanted)) if wanted else 1
        """Parts that a shard is dealt into by the value of its band."""
        self.trees = [(np.uint64(m), radius, self._grow(np.sort(sample), np.uint64(m), radius)) for m in masks]

    def _grow(self, points: np.ndarray, mask: np.uint64, radius: int, overlaps: int = 0):
        """A leaf number, or ``(vantage, mask, split, radius, near side, far side)``."""
        if len(points) > self.least and overlaps < OVERLAP_LEVELS:
            deeper = overlaps + (radius > 0)
            for vantage in points[np.linspace(0, len(points) - 1, 4).astype(int)]:
                d = np.bitwise_count((points ^ vantage) & mask).astype(int)
                split = int(np.median(d))
                split -= split == d.max()
                near, far = points[d <= split], points[d > split - radius]
                if 0 < len(near) and max(len(near), len(far)) < 0.9 * len(points):
                    return (vantage, mask, split, radius, self._grow(near, mask, radius, deeper),
                            self._grow(far, mask, radius, deeper))
            if mask != np.uint64(ALL_BITS):
                return self._grow(points, np.uint64(ALL_BITS), self.max_bits, overlaps)
        self.leaves += 1
        return self.leaves - 1

    def shards(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(shard, position)`` for every shard that each of ``points`` belongs to."""
        shard, position = [], []
        todo = [(tree, np.arange(len(points)), mask if radius == 0 else None) for mask, radius, tree in self.trees]
        while todo:
            node, at, band = todo.pop()
            if isinstance(node, int):
                part = 0 if band is None else _spread(points[at] & band) % np.uint64(self.deals)
                shard.append(np.full(len(at), node * self.deals) + np.asarray(part, dtype=np.int64))
                position.append(at)
            elif len(at):
                vantage, mask, split, radius, near, far = node
                d = np.bitwise_count((points[at] ^ vantage) & mask).astype(int)
                todo += [(near, at[d <= split], band), (far, at[d > split - radius], band)]
        return np.concatenate(shard), np.concatenate(position)


def _spread(values: np.ndarray) -> np.ndarray:
    """A hash of each of ``values``, equal for equal ones."""
    mixed = (values ^ values >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(29)


def shard_links(points: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each point the first point of its group, where points at most ``max_bits`` apart are linked."""
    root = np.arange(len(points))
    step = max(1, (1 << 21) // max(1, len(points)))
    for s in range(0, len(points), step):
        a, b = np.nonzero(np.bitwise_count(points[s:s + step, None] ^ points[None, s:]) <= max_bits)
        join_roots(root, a + s, b + s)
    return root


def comparisons(shards: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``(task, fp)``: the groups to compare so that all fingerprints of every shard meet.

    A shard of up to ``crowded`` rows is one group. A larger one is cut into
    blocks of half that size, and each pair of its blocks is a group.
    """
    full = saved(shards.groupBy("shard").agg(F.count("*").alias("n")).where(F.col("n") > crowded)
                 .select("shard", F.ceil(2 * F.col("n") / crowded).alias("blocks")))
    block = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != block)
    pairs = F.transform(others, lambda other: F.xxhash64("shard", F.least(block, other), F.greatest(block, other)))
    return shards.join(full, "shard", "left").select(
        F.explode(F.when(F.col("blocks").isNull(), F.array(F.xxhash64("shard"))).otherwise(pairs)).alias("task"), "fp")


def fingerprint_groups(fps: DataFrame, max_bits: int = MAX_BITS, bands: int | None = None,
                       shard_rows: int = SHARD_ROWS, sample_rows: int = SAMPLE_ROWS,
                       crowded: int = CROWDED) -> DataFrame:
    """``(fp, group)`` for every fingerprint linked to a different one; ``group`` is the same for all reachable.

    ``fps`` holds each fingerprint once; it is read several times.
    """
    points = fps.select("fp")
    sample = points.orderBy(F.xxhash64("fp")).limit(sample_rows).toPandas()["fp"].to_numpy(dtype=np.int64)
    forest = VantageForest(sample.view(np.uint64), points.count(), max_bits, bands, shard_rows)

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy()
            shard, at = forest.shards(fp.view(np.uint64))
            yield pa.record_batch([pa.array(shard), pa.array(fp[at])], names=["shard", "fp"])

    def linked(group: pa.Table) -> pa.Table:
        fp = group.column("fp").to_numpy()
        root = shard_links(fp.view(np.uint64), max_bits)
        hangs = root != np.arange(len(root))
        return pa.table({"a": fp[hangs], "b": fp[root[hangs]]})

    links = (comparisons(points.mapInArrow(dealt, "shard long, fp long"), crowded)
             .groupBy("task").applyInArrow(linked, "a long, b long"))
    return connected_components(links).select(F.col("node").alias("fp"), F.col("component").alias("group"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``tie``, ``fp``, ``component_id`` and ``first_tie``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id reachable over
    links. Null texts count as empty, and all texts without words have
    fingerprint 0 and are linked. A null id is never the smallest unless the
    component has no other. ``(component_id, first_tie)`` names one row of
    each component, also where ids repeat.
    """
    rows = saved(fingerprints(docs, id_col, text_col, words))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "tie"))
    by_fp = saved(rows.groupBy("fp").agg(first.alias("first")))
    placed = saved(by_fp.join(fingerprint_groups(by_fp, max_bits), "fp", "left")
                   .select("fp", "first", F.coalesce("group", "fp").alias("group")))
    best = placed.groupBy("group").agg(F.min("first").alias("best"))
    placed = placed.join(best, "group").select("fp", F.col("best.id").alias("component_id"),
                                               F.col("best.tie").alias("first_tie"))
    return rows.join(placed, "fp").select("id", "tie", "fp", "component_id", "first_tie")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that stay: of each component, one row with the smallest id, all columns kept."""
    first = near_duplicates(docs, id_col, text_col, words, max_bits).where(
        F.col("id").eqNullSafe(F.col("component_id")) & (F.col("tie") == F.col("first_tie")))
    tie = free_name(docs, "_tie")
    stay = first.select(F.col("tie").alias(tie)).distinct()
    return docs.withColumn(tie, row_hash(docs)).join(stay, tie, "left_semi").dropDuplicates([tie]).drop(tie)
