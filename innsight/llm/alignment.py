"""How the tokens of two tokenizers line up in the same texts.

A byte-level BPE tokenizer (A) and a sentencepiece model (B) cut a text in
different places. Their character spans give the cuts; where several tokens
share one character, as byte-fallback tokens do, the bytes the tokens stand
for place the cut inside it. Tokens are linked if their bytes overlap, and
where both tokenizers cut, a group of linked tokens ends.

No token of either tokenizer goes on past the end of a word into the space
after it. So texts are cut there, and a task aligns each distinct piece once,
many of them in one go, however often it occurs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.text import byte_slices, saved

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
"""Files of the two tokenizers in the tokenizer folder."""
COMMON_LINKS = 1 << 17
"""Links, by number of documents, that every task gets a copy of; the others are joined."""
KEPT_PIECES = 1 << 19
"""Aligned pieces that a task remembers from one slice of texts to the next."""
BLOCK_CHARS = 1 << 17
"""Characters of pieces that are tokenized in one go."""

SPACE = "\u2581"
"""What stands for a space in sentencepiece tokens."""
_WORD_END = re.compile(r"(?<=\S) (?!\Z)")
_OTHER_SPACE = re.compile(r"\s |^ | \Z")
_BYTE_TOKEN = re.compile(r"<0x([0-9A-F]{2})>")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level tokens: itself if printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    """The bytes that a sentencepiece token stands for."""
    byte = _BYTE_TOKEN.fullmatch(piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace(SPACE, " ").encode()


def byte_cuts(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte offset at which each token ends.

    ``ends`` is where its characters end. A token whose bytes don't fill its
    characters shares one with others; it ends where its own bytes do.
    """
    return np.where(np.diff(ends, prepend=0) == sizes, ends, np.cumsum(sizes))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i]`` to ``starts[i] + sizes[i] - 1`` for every ``i``, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)


def align(a: np.ndarray, a_cuts: np.ndarray, b: np.ndarray, b_cuts: np.ndarray, ends: np.ndarray) -> dict | None:
    """The alignment of pieces of text that end at the given byte offsets.

    Of every piece: ``groups`` as text, and its numbers of ``group`` and
    ``link`` entries and of ``a`` and ``b`` tokens; of every group its
    ``length`` in bytes; of every link the two ids. None if a token lies
    across the end of a piece.
    """
    both = np.intersect1d(a_cuts, b_cuts, assume_unique=True)
    if not np.isin(ends, both, assume_unique=True).all():
        return None
    cuts = np.sort(np.concatenate((a_cuts, b_cuts)), kind="stable")
    cuts = cuts[np.diff(cuts, append=-1) != 0]
    a_group, b_group = np.searchsorted(both, a_cuts), np.searchsorted(both, b_cuts)
    # In the text, the A tokens of a group stand before its B tokens.
    a_place = np.arange(len(a)) + np.searchsorted(b_group, a_group)
    b_place = np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")
    ids, marks = np.empty(len(a) + len(b), dtype=np.int64), np.zeros(len(a) + len(b), dtype=np.int64)
    ids[a_place], ids[b_place] = a, b
    marks[a_place[np.isin(a_cuts, both)]] = 1
    marks[b_place[np.isin(b_cuts, both)]] = 2
    marks[b_place[np.isin(b_cuts, ends)]] = 3
    tokens = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), pa.array([",", "|", ";", ""]).take(pa.array(marks)), "")

    def per_piece(cuts: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(cuts, ends, side="right"), prepend=0)

    sizes = {"group": per_piece(both), "link": per_piece(cuts), "a": per_piece(a_cuts), "b": per_piece(b_cuts)}
    texts = pa.ListArray.from_arrays(_offsets(sizes["a"] + sizes["b"]).astype(np.int32), tokens)
    found = sizes | {"length": np.diff(both, prepend=0), "link_a": a[np.searchsorted(a_cuts, cuts)],
                     "link_b": b[np.searchsorted(b_cuts, cuts)]}
    return {"groups": pc.binary_join(texts, "")} | {k: v.astype(np.int32) for k, v in found.items()}


NOTHING = {"groups": pa.array([""]), **{k: np.zeros(1, dtype=np.int32) for k in ("group", "link", "a", "b")},
           **{k: np.zeros(0, dtype=np.int32) for k in ("length", "link_a", "link_b")}}
"""What :func:`align` returns for a piece without tokens."""


class Aligner:
    """The two tokenizers and the pieces aligned so far; ``folder`` defaults to the one TOKENIZER_DIR names."""

    def __init__(self, folder: str | None = None):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        folder = folder or os.environ["TOKENIZER_DIR"]
        self.a = Tokenizer.from_file(os.path.join(folder, BYTE_LEVEL))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        byte, tokens = byte_characters(), self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in tokens.items():
            self.a_bytes[i] = bytes(byte[c] for c in token)
        self.b_bytes = [piece_bytes(p) for p in self.b.id_to_piece(list(range(len(self.b))))]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        self.cuts_words = not any(re.search(r"\S ", t.decode(errors="replace")) for t in chain(self.a_bytes, self.b_bytes))
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.wrong: list[int] = []
        self.known = {k: v[:0] for k, v in NOTHING.items()}

    def pieces(self, text: str | None) -> list[str]:
        """The text, cut at spaces where neither tokenizer has a token across; nothing if it is null or empty.

        Each piece follows a space, which belongs to its tokens.
        """
        if not text:
            return []
        if not self.cuts_words:
            return [text]
        return _WORD_END.split(text) if _OTHER_SPACE.search(text) else text.split(" ")

    def learn(self, pieces: Iterable[str]) -> None:
        """Align the pieces that are not known yet."""
        new = list(set(pieces).difference(self.place))
        # White space at the end of a piece could join the space that the next one starts with.
        open_ended = [p for p in new if p[-1].isspace()]
        new = list(set(new).difference(open_ended)) if open_ended else new
        block = np.cumsum([len(p) for p in new]) // BLOCK_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(new)]
        parts = [self.known, *chain.from_iterable(self._aligned(new[i:j]) for i, j in zip(cuts, cuts[1:])),
                 *chain.from_iterable(self._aligned([p]) for p in open_ended)]
        self.known = {k: pa.concat_arrays([p[k] for p in parts]) if k == "groups" else np.concatenate([p[k] for p in parts])
                      for k in NOTHING}

    def _aligned(self, block: list[str]) -> list[dict]:
        """Align pieces in one go; if the tokens don't spell them, each half by itself, down to the pieces at fault."""
        if not block:
            return []
        text = " ".join(block)
        a, b = self.a.encode(" " + text, add_special_tokens=False), self.b.encode(text, return_type="proto").pieces
        a_ids, b_ids = a.ids, [p.id for p in b]
        found = None
        if (b"".join(map(self.a_bytes.__getitem__, a_ids)) == b"".join(map(self.b_bytes.__getitem__, b_ids))
                == (" " + text).encode()):
            a_ids, b_ids, at = np.array(a_ids), np.array(b_ids), _offsets(_utf8_sizes(" " + text))
            a_ends = at[np.fromiter(chain.from_iterable(a.offsets), np.int64)[1::2]]
            b_ends = np.array([p.end for p in b]) + 1
            found = align(a_ids, byte_cuts(a_ends, self.a_sizes[a_ids]), b_ids, byte_cuts(b_ends, self.b_sizes[b_ids]),
                          at[np.cumsum([len(p) + 1 for p in block])])
        if found is None and len(block) > 1:
            half = len(block) // 2
            return self._aligned(block[:half]) + self._aligned(block[half:])
        if found is None:
            self.wrong.append(len(self.place))
        self.place.update(zip(block, range(len(self.place), len(self.place) + len(block))))
        return [NOTHING if found is None else found]


def _utf8_sizes(text: str) -> np.ndarray:
    """Bytes of each character."""
    code = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    return 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF).astype(np.int64)


@lru_cache(maxsize=1)
def aligner(folder: str | None) -> Aligner:
    """The tokenizers, loaded once per Python worker."""
    return Aligner(folder)


def _texts(batches: Iterable[pa.RecordBatch], folder: str | None) -> Iterator[tuple[pa.Array, Aligner, np.ndarray, np.ndarray]]:
    """For each slice of texts their ids, the aligner, the places of all their pieces, and how many each text has."""
    tool = aligner(folder)
    for batch in batches:
        for texts, ids in byte_slices(batch.column("text"), batch.column("id")):
            if len(tool.place) > KEPT_PIECES:
                tool.forget()
            cut = [tool.pieces(t) for t in texts.to_pylist()]
            tool.learn(chain.from_iterable(cut))
            sizes = np.array([len(p) for p in cut], dtype=np.int64)
            places = np.fromiter(map(tool.place.__getitem__, chain.from_iterable(cut)), np.int64, sizes.sum())
            if tool.wrong:
                text = np.repeat(np.arange(len(cut)), sizes)
                without = np.unique(text[np.isin(places, tool.wrong)])
                places = places[~np.isin(text, without)]
                sizes[without] = 0
            yield ids, tool, places, sizes


def _links(tool: Aligner, places: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each text's distinct links: the text, both ids, and how often the link occurs there."""
    sizes = tool.known["link"]
    spread = ranges(_offsets(sizes)[places], sizes[places])
    width = len(tool.b_bytes)
    key = ((np.repeat(texts, sizes[places]) * len(tool.a_bytes) + tool.known["link_a"][spread]) * width + tool.known["link_b"][spread])
    key, times = np.unique(key, return_counts=True)
    return key // width // len(tool.a_bytes), key // width % len(tool.a_bytes), key % width, times


def align_tokens(docs: DataFrame, tokenizers: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How both tokenizers cut each text: ``id, groups, ends, n_a, n_b, links``, one row per row of ``docs``.

    The text is a space and ``text_col``, whole and without special tokens;
    ``tokenizers`` is the folder of the tokenizer files. ``groups`` lists the
    token ids of each group as ``a1,a2|b1;a3|b2,b3``, ``ends`` the byte offset
    at which each ends, ``n_a`` and ``n_b`` count the tokens, and ``links``
    has each pair of linked ids with the number of ``times`` it occurs. Texts
    that are null, empty, or that a tokenizer doesn't give back byte for byte
    have no tokens.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tool, places, sizes in _texts(batches, tokenizers):
            known, at, texts = tool.known, _offsets(sizes), np.repeat(np.arange(len(sizes)), sizes)

            def total(of: str) -> np.ndarray:
                return np.diff(_offsets(known[of][places])[at])

            groups = pa.ListArray.from_arrays(at.astype(np.int32), known["groups"].take(pa.array(places)))
            lengths = known["length"][ranges(_offsets(known["group"])[places], known["group"][places])]
            n_groups, ends = total("group"), np.cumsum(lengths)
            ends -= np.repeat(_offsets(lengths)[_offsets(n_groups)[:-1]], n_groups)
            text, a, b, times = _links(tool, places, texts)
            links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (a, b, times)], names=["a", "b", "times"])
            yield pa.record_batch({
                "id": ids, "groups": pc.binary_join(groups, ";"),
                "ends": pa.ListArray.from_arrays(_offsets(n_groups).astype(np.int32), pa.array(ends.astype(np.int32))),
                "n_a": pa.array(total("a")), "n_b": pa.array(total("b")),
                "links": pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(sizes) + 1)).astype(np.int32), links)})

    return rows.mapInArrow(aligned, f"id {rows.schema['id'].dataType.simpleString()}, groups string, ends array<int>, "
                                    "n_a long, n_b long, links array<struct<a: int, b: int, times: int>>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, documents, best``: how many texts link two token ids, and whether no other link of ``a`` is in more."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("documents"))
    # A token has at most as many links as the other tokenizer has tokens.
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def link_support(aligned: DataFrame) -> DataFrame:
    """Rows of ``aligned`` with how well the corpus supports their links, in place of ``links``.

    ``n_links`` counts the links, ``n_best`` those that no other link of the same
    A token is in more documents than, and ``count_sum`` adds up the number of
    documents over all links. ``aligned`` is read several times, so save it first.

    Links found in many documents are few, so every task gets those; only the
    rare ones, spread thin over the pairs of ids, are shuffled and joined.
    """
    counts = saved(link_counts(aligned))
    common = counts.orderBy(F.desc("documents"), "a", "b").limit(COMMON_LINKS).toArrow().combine_chunks()
    keys = _keys(common["a"], common["b"])
    order = np.argsort(keys)
    keys, documents, best = keys[order], common["documents"].to_numpy()[order], common["best"].to_numpy()[order]
    shared = aligned.sparkSession.sparkContext.broadcast((keys, documents, best))

    @F.arrow_udf("struct<n_links: long, n_best: long, count_sum: long, rare: array<struct<a: int, b: int, times: int>>>")
    def support(links: pa.Array) -> pa.Array:
        keys, documents, best = shared.value
        ends = np.concatenate(([0], np.cumsum(links.value_lengths().to_numpy())))
        flat = links.flatten()
        a, b, times = flat.field("a"), flat.field("b"), flat.field("times").to_numpy().astype(np.int64)
        wanted = _keys(a, b)
        place = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
        known = keys[place] == wanted if len(keys) else np.zeros(len(wanted), dtype=bool)
        place = place[known]

        def per_row(values: np.ndarray, of: np.ndarray | slice = slice(None)) -> np.ndarray:
            total = np.zeros(len(wanted) + 1, dtype=np.int64)
            total[1:][of] = values
            return np.diff(np.cumsum(total)[ends])

        rare = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(~known)))[ends].astype(np.int32), flat.filter(~known))
        return pa.StructArray.from_arrays(
            [pa.array(per_row(times)), pa.array(per_row(times[known] * best[place], known)),
             pa.array(per_row(times[known] * documents[place], known)), rare], names=["n_links", "n_best", "count_sum", "rare"])

    others = [c for c in aligned.columns if c != "links"]
    rows = saved(aligned.withColumn("s", support("links")).select(F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("of"), "s"))
    rare = (rows.select("row", F.inline("s.rare")).join(counts, ["a", "b"]).groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("documents")).alias("count_sum")))
    return rows.join(rare, "row", "left").select(
        "of.*", "s.n_links", *[(F.col(f"s.{c}") + F.coalesce(rare[c], F.lit(0))).alias(c) for c in ("n_best", "count_sum")])


def _keys(a: pa.ChunkedArray | pa.Array, b: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One number for each pair of ids."""
    return a.to_numpy().astype(np.int64) << 32 | b.to_numpy()
