"""Aligned tokens against a plain walk over whole texts, and corpus counts against dictionaries."""

from collections import Counter
from itertools import accumulate

import pytest

from innsight.llm import alignment
from innsight.llm.alignment import Aligner, align_tokens, link_counts, link_support

TEXTS = ["the cat sat on the mat", "a  b", "x \n y", "x  y  z ", "it's  'll ok", "\x1c a \x1d b", " a", "  ", "naïve 世界 𐍈𐍈 é",
         "</s> <s> <|endoftext|> x", "\t a\r\n b", "a 　 b . , !", "mark ▁ here", "", None, "the cat", "\x00", "<0x41> b",
         "über " * 3000]


def plain(tool, text):
    """Groups, links and token numbers, by comparing the bytes of every two tokens of the whole text."""
    if not text:
        return [], Counter(), 0, 0
    a, b = tool.a.encode(" " + text, add_special_tokens=False).ids, tool.b.encode(text)
    a_bytes, b_bytes = [tool.a_bytes[i] for i in a], [tool.b_bytes[i] for i in b]
    if b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return [], Counter(), 0, 0
    a_ends, b_ends = (list(accumulate(map(len, side))) for side in (a_bytes, b_bytes))
    groups, links, i, j = [], Counter(), 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        i1, j1 = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
        groups.append((a[i:i1], b[j:j1], end))
        links.update((a[x], b[y]) for x in range(i, i1) for y in range(j, j1)
                     if max(a_ends[x] - len(a_bytes[x]), b_ends[y] - len(b_bytes[y])) < min(a_ends[x], b_ends[y]))
        i, j = i1, j1
    return groups, links, len(a), len(b)


@pytest.fixture(scope="module")
def tool():
    return Aligner()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


@pytest.mark.parametrize("block", [1, 1 << 18])
def test_equals_plain_walk_over_whole_texts(spark, docs, tool, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block)
    found = {r["id"]: r for r in align_tokens(docs).collect()}
    for i, text in enumerate(TEXTS):
        groups, links, n_a, n_b = plain(tool, text)
        r = found[i]
        assert r["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b, _ in groups), text
        assert r["ends"] == [end for *_, end in groups]
        assert (r["n_a"], r["n_b"], {(x["a"], x["b"]): x["times"] for x in r["links"]}) == (n_a, n_b, links)


@pytest.mark.parametrize("common", [0, 5, 1 << 17])
def test_support_equals_plain_counts(spark, docs, tool, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_LINKS", common)
    links = [plain(tool, t)[1] for t in TEXTS]
    documents = Counter(link for each in links for link in each)
    most = {}
    for (a, _), n in documents.items():
        most[a] = max(n, most.get(a, 0))
    aligned = align_tokens(docs).cache()
    assert {(r["a"], r["b"]): (r["documents"], r["best"]) for r in link_counts(aligned).collect()} == {
        link: (n, n == most[link[0]]) for link, n in documents.items()}
    found = {r["id"]: (r["n_links"], r["n_best"], r["count_sum"]) for r in link_support(aligned).collect()}
    assert found == {i: (sum(each.values()), sum(n for link, n in each.items() if documents[link] == most[link[0]]),
                         sum(n * documents[link] for link, n in each.items())) for i, each in enumerate(links)}


def test_empty_table(spark, docs):
    assert link_support(align_tokens(docs.limit(0))).count() == 0
