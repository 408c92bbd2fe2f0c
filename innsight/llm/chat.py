"""Formatting conversations for training, with a mask of the text to learn from.

Each turn becomes ``<|start|>role<|message|>text<|end|>``. Control strings
that occur inside a role or text are escaped, so no text can open or close a
turn, and :func:`parse` gives back exactly what went in.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
# Control strings: this template's own, and those other chat templates and tokenizers treat as special.
_TAILS = r"(\|(?:start|message|end|im_start|im_end|endoftext)\|>|/?s>|/?INST\])"
_PLAIN, _ESCAPED = rf"([<\[])(\\*){_TAILS}", rf"([<\[])\\(\\*){_TAILS}"
_TURN = re.compile(r"<\|start\|>(.*?)<\|message\|>(.*?)<\|end\|>", re.DOTALL)
SLICE_BYTES = 4 << 20
LONG_BYTES, BLOCK_BYTES = 4 << 10, 1 << 20
FORMATTED = "conv_id {id}, text string, loss_spans array<struct<start: long, end: long>>"


def escape(texts: pa.Array) -> pa.Array:
    """``texts`` with a backslash put into each control string (one more if it has some already)."""
    return pc.replace_substring_regex(texts, _PLAIN, r"\1\\\2\3")


def unescape(text: str) -> str:
    return re.sub(_ESCAPED, r"\1\2\3", text)


def parse(text: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def format_conversations(turns: DataFrame, learn_from: str = "assistant", id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``text`` and ``loss_spans``.

    ``loss_spans`` are the character ranges of the texts whose role is
    ``learn_from``, without any markup. Turns come by number, null first;
    turns with the same number by role and text. Repeated rows are kept. Null
    roles and texts count as empty, and rows with a null id form one
    conversation.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    talks = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    schema = FORMATTED.format(id=talks.schema["conv_id"].dataType.simpleString())
    return talks.mapInArrow(lambda batches: _formatted(batches, learn_from), schema)


def _formatted(batches: Iterable[pa.RecordBatch], learn_from: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            text, spans = assemble(part.column("turns"), learn_from)
            yield pa.record_batch([part.column("conv_id"), text, spans], names=["conv_id", "text", "loss_spans"])


def assemble(talks: pa.ListArray, learn_from: str) -> tuple[pa.Array, pa.Array]:
    """Formatted texts and loss spans of ``talks``, lists of (turn, role, text).

    Every turn is five segments: marker, role, marker, text, marker. Their
    lengths give the offset of each in one buffer, and each kind of segment is
    copied there in one go.
    """
    turns = talks.flatten()
    role, text = escape(turns.field("role")), escape(turns.field("text"))
    segments = [pa.array([START]), role, pa.array([MESSAGE]), text, pa.array([END])]
    lengths = np.column_stack([np.broadcast_to(pc.binary_length(s).to_numpy(zero_copy_only=False), len(turns))
                               for s in segments]).astype(np.int64)
    ends = np.cumsum(lengths).reshape(lengths.shape)
    out = np.empty(int(ends[-1, -1]) if len(turns) else 0, dtype=np.uint8)
    for k, segment in enumerate(segments):
        _scatter(out, ends[:, k] - lengths[:, k], lengths[:, k], segment)

    first = np.concatenate(([0], np.cumsum(pc.list_value_length(talks).to_numpy(zero_copy_only=False))))
    offsets = np.concatenate(([0], ends[:, -1]))[first]
    formatted = pa.LargeStringArray.from_buffers(len(talks), pa.py_buffer(offsets.astype(np.int64)),
                                                 pa.py_buffer(out)).cast(pa.string())

    chars = np.column_stack([np.broadcast_to(pc.utf8_length(s).to_numpy(zero_copy_only=False), len(turns))
                             for s in segments]).astype(np.int64)
    char_ends = np.cumsum(chars).reshape(chars.shape)
    talk = np.repeat(np.arange(len(talks)), np.diff(first))
    base = np.concatenate(([0], char_ends[:, -1]))[first][talk]
    learn = pc.equal(turns.field("role"), learn_from).to_numpy(zero_copy_only=False).astype(bool)
    spans = pa.StructArray.from_arrays([pa.array((char_ends[:, 2] - base)[learn]),
                                        pa.array((char_ends[:, 3] - base)[learn])], names=["start", "end"])
    counts = np.concatenate(([0], np.cumsum(np.bincount(talk[learn], minlength=len(talks)))))
    return formatted, pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), spans)


def _scatter(out: np.ndarray, starts: np.ndarray, lengths: np.ndarray, segment: pa.Array) -> None:
    """Copy the strings of ``segment`` (or its only one, each time) to ``starts`` in ``out``.

    Long strings are copied one by one. Short ones go together, by an index for
    each byte, in blocks that keep these indices small.
    """
    offsets = np.frombuffer(segment.buffers()[1], dtype=np.int32)[segment.offset:segment.offset + len(segment) + 1]
    data = np.frombuffer(segment.buffers()[2] or b"", dtype=np.uint8)
    source = np.broadcast_to(offsets[:-1], len(starts)).astype(np.int64)
    long = lengths > LONG_BYTES
    for to, at, size in zip(starts[long], source[long], lengths[long]):
        out[to:to + size] = data[at:at + size]
    short = np.flatnonzero(~long)
    blocks = np.cumsum(lengths[short]) // BLOCK_BYTES
    for rows in np.split(short, np.flatnonzero(np.diff(blocks)) + 1):
        sizes = lengths[rows]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[np.repeat(starts[rows], sizes) + within] = data[np.repeat(source[rows], sizes) + within]
