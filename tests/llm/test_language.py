"""Language identification: n-grams, filters, and accuracy on texts not learned from."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from innsight.llm.language import LanguageFilter, identify_languages, learn_languages, n_grams

# Made-up vocabularies; "aa" and "bb" share half of theirs.
WORDS = {"aa": "lorem dolor amet elit tempor magna".split(), "bb": "lorem dolor amet sunda waktu hari".split(),
         "cc": "мир дом вода свет".split()}


def test_n_grams_stay_inside_words_and_texts():
    grams, first = n_grams(pa.array(["Ab 1. c", None, "", "é", "xyz"]))
    found = [g.tobytes().decode() for g in grams]
    assert [found[a:b] for a, b in zip(first, first[1:])] == [[" ab "], [], [], [" é "], [" xyz", "xyz "]]


def test_filters_return_all_languages_of_a_gram():
    grams = np.arange(3000, dtype=np.uint32) * 7919
    language = np.repeat([0, 1, 69], 1000)
    model = LanguageFilter.of([f"l{k:02}" for k in range(70)], language, grams)
    assert model.table.shape[1] == 2 and model.false_rate[5] == 0
    text = pa.array([b" abc def "]).cast(pa.string())
    own, _ = n_grams(text)
    model = LanguageFilter.of(["x", "y"], np.repeat([0, 1], [len(own), 2]), np.concatenate([own, own[:2]]))
    total, known = model.known(text)
    assert total[0] == len(own) and known[0] == pytest.approx([len(own), 2], abs=0.01)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [(" ".join(rng.choices(WORDS[lang], k=20)), lang) for lang in WORDS for _ in range(50)]
    return learn_languages(spark.createDataFrame([*rows, (None, "aa"), ("lorem", None)], "text string, lang string").repartition(3))


def test_new_texts_and_odd_ones(spark, model):
    rng = random.Random(4)
    rows = [(lang, " ".join(rng.choices(WORDS[lang], k=12)).upper() if lang != "cc" else "вода, дом!") for lang in WORDS for _ in range(40)]
    rows += [("und", t) for t in (None, "", " 12 !? ", "…")] + [("cc", "свет " * 200_000), ("aa", "tempor magna"), ("aa", "tempor magna")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    for r in identify_languages(docs, model).collect():
        assert r["language"]["lang"] == r["lang"] and 0 <= r["language"]["score"] <= 1
    assert identify_languages(docs.limit(0), model).count() == 0


def test_text_without_letters_has_no_language_even_if_its_grams_are_known(spark):
    docs = spark.createDataFrame([("lorem … dolor — １２３ amet", "aa")] * 5, "text string, lang string")
    odd = spark.createDataFrame([("…",), ("— …",), ("１２３",), ("… é",)], "text string")
    found = [tuple(r["language"]) for r in identify_languages(odd, learn_languages(docs)).collect()]
    assert found[:3] == [("und", 0.0)] * 3 and found[3][0] == "aa"


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string, lang string")
    docs = spark.createDataFrame([("some text",)], "text string")
    assert identify_languages(docs, learn_languages(none)).first()["language"] == ("und", 0.0)


def test_filters_equal_plain_sets_of_n_grams(spark, model):
    def grams(text):
        seen = " " + "".join(c.lower() if c.isalpha() else " " for c in text) + " "
        raw = seen.encode()
        return [raw[i:i + 4] for i in range(len(raw) - 3) if b"  " not in raw[i:i + 4]]

    rng = random.Random(3)
    counts = {lang: Counter(g for _ in range(50) for g in grams(" ".join(rng.choices(WORDS[lang], k=20)))) for lang in WORDS}
    share = {lang: {g: n / c.total() for g, n in c.items()} for lang, c in counts.items()}
    usual = {lang: {g for g, s in own.items() if s >= 2e-5 and s >= 0.05 * max(o.get(g, 0) for o in share.values())}
             for lang, own in share.items()}
    texts = [" ".join(rng.choices(WORDS["aa"] + WORDS["bb"] + WORDS["cc"] + ["xyzzy"], k=9)) for _ in range(200)]
    total, known = model.known(pa.array(texts))
    plain = [[sum(g in usual[lang] for g in grams(t)) for lang in model.languages] for t in texts]
    assert total.tolist() == [len(grams(t)) for t in texts]
    assert known == pytest.approx(np.array(plain), abs=0.1)
