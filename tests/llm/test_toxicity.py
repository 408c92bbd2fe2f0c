"""Toxicity: hashed words, gradients, thresholds, and accuracy on texts not learned from."""

import random

import numpy as np
import pyarrow as pa
import pytest

from innsight.llm.toxicity import PAD, TextNet, best_threshold, hashed_words, learn_toxicity, score_toxicity

# Invented words stand for insults; "grob" begins a family of them.
INSULTS = ("zorgwit", "blarkhead", "grobling", "grobnik", "grobster", "grobface")


def texts(rng, n, insults=INSULTS):
    out = []
    for i in range(n):
        words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 120))]
        toxic = i % 3 == 0
        for _ in range(rng.randint(1, 4) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        out.append((i, " ".join(words), rng.choice(["xx", "yy"]), int(toxic)))
    return out


def test_words_hash_alike_wherever_they_are():
    features, first = hashed_words(pa.array(["Ab, cdefgh", None, "...", "x cdefgh AB cdefij cdef"]))
    assert first.tolist() == [0, 2, 2, 2, 7]
    ab, cdefgh = features[0], features[1]
    assert (features[4] == ab).all() and (features[3] == cdefgh).all()
    assert features[5][1] == features[6][1] == cdefgh[1] and features[5][0] != cdefgh[0]


def test_score_of_a_text_does_not_depend_on_its_neighbours():
    rng = np.random.default_rng(0)
    net = TextNet(rng.normal(size=PAD))
    batch = pa.array(["one two three", "", "four", "five six"])
    together = net.raw(*hashed_words(batch))
    alone = [net.raw(*hashed_words(pa.array([t.as_py()])))[0] for t in batch]
    assert together == pytest.approx(alone, rel=1e-4)


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    net = TextNet(rng.normal(size=PAD))
    for name in ("embedding", "bias", "out", "level"):
        setattr(net, name, getattr(net, name).astype(np.float64))
    net.filters = [f.astype(np.float64) for f in net.filters]
    features, first = hashed_words(pa.array(["one two three two", "four five"]))
    toxic = np.array([True, False])

    def loss():
        raw = net.raw(features, first)
        return np.log1p(np.exp(np.where(toxic, -raw, raw))).sum()

    rows, grads = net._gradients(features, first, toxic)
    for weight, grad, at in ((net.filters[2], grads[3], (1, 2, 0)), (net.bias, grads[4], 3), (net.out, grads[5], 5),
                             (net.embedding, grads[0], (rows[0], 0))):
        found = grad[(0, 0)] if weight is net.embedding else grad[at]
        before = weight[at]
        weight[at] = before + 1e-3
        up = loss()
        weight[at] = before - 1e-3
        assert found == pytest.approx((up - loss()) / 2e-3, abs=2e-3)
        weight[at] = before


def test_threshold_is_in_the_middle_of_the_gap():
    assert best_threshold(np.array([3.0, -1, 0, 5]), np.array([True, False, False, True])) == 1.5
    assert best_threshold(np.array([1.0, 2]), np.array([False, False])) == 3


def test_texts_not_learned_from(spark):
    rows = texts(random.Random(5), 900)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int").repartition(4)
    labels = docs.selectExpr("doc_id", "score AS toxic").where("doc_id < 600")
    labels = labels.unionByName(spark.createDataFrame([(1, None), (None, 1), (99999, 1)], labels.schema))
    model = learn_toxicity(docs, labels)
    scored = score_toxicity(docs, model, into="found").where("doc_id >= 600").collect()
    assert sum((r["found"] >= 0.5) == r["score"] for r in scored) >= 0.97 * len(scored)
    odd = spark.createDataFrame([(None,), ("",), ("a nice text " * 50_000,), ("zorgwit grobnik " + "lime salt " * 50_000,)], "text string")
    found = [r["score"] for r in score_toxicity(odd, model).collect()]
    assert all(0 <= s <= 1 for s in found) and [s >= 0.5 for s in found] == [False, False, False, True]
    assert score_toxicity(odd.limit(0), model).count() == 0


def test_thresholds_follow_the_class_ratio_of_all_labels(spark):
    # One text in 20 is toxic. Half of those have a word that four times as many clean texts have too.
    rng, rows = random.Random(7), []
    for i in range(6000):
        words = rng.choices(("lime", "salt", "moon", "rain", "tree", "lane"), k=20)
        if i % 20 == 0:
            words[rng.randrange(20)] = "zorgwit" if i % 40 else "blarkhead"
        elif i % 10 == 1:
            words[rng.randrange(20)] = "blarkhead"
        rows.append((i, " ".join(words), "xx", int(i % 20 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = learn_toxicity(docs, docs.select("doc_id", "toxic"), per_class=200)
    found = score_toxicity(docs, model).where("score >= 0.5").groupBy("toxic").count().collect()
    assert {r["toxic"]: r["count"] for r in found} == {1: 150}


def test_one_class_or_no_labels_score_nothing(spark):
    docs = spark.createDataFrame([(1, "a b", "xx"), (2, "c", None)], "doc_id long, text string, lang string")
    for labels in ([], [(1, 0), (2, 0)]):
        model = learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert model.net is None and {r["score"] for r in score_toxicity(docs, model).collect()} == {0.0}


def test_scores_equal_a_plain_forward_pass():
    rng = np.random.default_rng(2)
    net = TextNet(rng.normal(size=PAD))
    for made in ["one two three two", "", "four", "a b c d e f g"]:
        features, first = hashed_words(pa.array([made]))
        none = np.zeros(net.embedding.shape[1])
        words = [none, *[sum(net.embedding[h] for h in word) for word in features], none, none]
        pooled = [max(sum(f[k, n] @ words[i + k] for k in range(len(f))) for i in range(len(features) + 1))
                  for f in net.filters for n in range(f.shape[1])]
        score = sum(o * max(0, p + b) for o, p, b in zip(net.out, pooled, net.bias)) + net.level[0]
        assert net.raw(features, first)[0] == pytest.approx(score, rel=1e-4, abs=1e-5)
