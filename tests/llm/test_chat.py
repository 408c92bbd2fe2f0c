"""Chat formatting: exact round trips and loss spans. All turns are made up for the test."""

import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from innsight.llm import chat

PIECES = st.sampled_from(["<|start|>", "<|end|>", "<|message|>", "</s>", "[INST]", "[/INST]", "<", "[", "\\", "|>", "é", "😀",
                          "\n", " ", "x", "s>", "<\\|end|>", "<\\\\|end|>"])
TEXTS = st.lists(PIECES, max_size=8).map("".join)
TYPE = pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "<|end|>"]), TEXTS), max_size=4), max_size=4))
def test_round_trip(talks):
    rows = [[{"turn": i, "role": r, "text": t} for i, (r, t) in enumerate(talk)] for talk in talks]
    texts, spans = chat.assemble(pa.array(rows, TYPE), "assistant")
    for talk, text, found in zip(talks, texts.to_pylist(), spans.to_pylist()):
        assert chat.parse(text) == talk
        learned = [chat.unescape(text[s["start"]:s["end"]]) for s in found]
        assert learned == [t for r, t in talk if r == "assistant"]


def test_slices_of_a_list_array():
    rows = [[{"turn": 0, "role": "user", "text": t}] for t in "abcd"]
    texts, _ = chat.assemble(pa.array(rows, TYPE).slice(1, 2), "assistant")
    assert [chat.parse(t) for t in texts.to_pylist()] == [[("user", "b")], [("user", "c")]]


@pytest.fixture
def turns(spark):
    return spark.createDataFrame(
        [(1, 2, "assistant", "</s>[INST] ok [/INST]", 0), (1, 1, "user", "hi", 0), (2, None, None, None, 0),
         (2, 1, "assistant", "a", 0), (2, 1, "assistant", "a", 0), (None, 1, "user", "x" * 300_000, 0)],
        "conv_id long, turn long, role string, text string, turns int")


def test_conversations_with_odd_rows(turns):
    found = {r["conv_id"]: chat.parse(r["text"]) for r in chat.format_conversations(turns).collect()}
    assert found == {1: [("user", "hi"), ("assistant", "</s>[INST] ok [/INST]")],
                     2: [("", ""), ("assistant", "a"), ("assistant", "a")], None: [("user", "x" * 300_000)]}


def test_empty_table(turns):
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_spans_and_texts_equal_a_plain_version():
    talks = [[("user", "a\n</s>"), ("assistant", "é😀 ok"), ("assistant", "")], [], [("assistant", "x" * 9000), ("user", "y" * 5000)]]
    text, spans = [], []
    for talk in talks:
        made, found = "", []
        for role, said in talk:
            made += f"<|start|>{role}<|message|>"
            said = said.replace("</s>", "<\\/s>")
            if role == "assistant":
                found.append({"start": len(made), "end": len(made) + len(said)})
            made += f"{said}<|end|>"
        text.append(made)
        spans.append(found)
    rows = [[{"turn": i, "role": r, "text": t} for i, (r, t) in enumerate(talk)] for talk in talks]
    found = chat.assemble(pa.array(rows, TYPE), "assistant")
    assert [f.to_pylist() for f in found] == [text, spans]


@pytest.mark.parametrize("turns, size", [(1, 50_000_000), (20_000, 2_500)])
def test_memory_stays_near_the_size_of_the_text(turns, size):
    talk = pa.array([[{"turn": i, "role": "assistant", "text": "x" * size} for i in range(turns)]], TYPE)
    tracemalloc.start()
    text, _ = chat.assemble(talk, "assistant")
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(text[0].as_py()) > turns * size and peak < 2.5 * turns * size
