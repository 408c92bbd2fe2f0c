"""Toxicity scores from a small convolutional network over hashed words.

A word is the sum of the embeddings of its hashed whole and two hashed
prefixes, so inflected and compounded forms of an insult share their evidence.
Filters over one, two and three words in a row are max-pooled over the whole
text: one insult counts as much in a long text as in a short one. The network
is trained in numpy on a bounded sample of labelled texts. What raw score
counts as toxic is calibrated for each language on all other labelled texts,
where the language is recognised from the text itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm.language import LanguageFilter, learn_languages
from innsight.llm.text import byte_slices, saved

SAMPLE_PER_CLASS = 4000
"""Labelled texts of each class that the network learns from."""
SAMPLE_CHARS = 20_000
"""Texts longer than this are not learned from (they are scored like any other)."""
HASH_BITS, DIMENSIONS, FILTERS, WIDTHS = 17, 8, 8, (1, 2, 3)
PREFIXES = (4, 6)
"""Bytes of the hashed prefixes."""
EPOCHS, BATCH, RATE = 3, 32, 0.05
PRIOR = 5.0
"""Texts by which the starting evidence of a hashed feature is drawn to none."""
ID_SLOTS = 1 << 23
"""Slots of the bitmap of labelled ids."""
LEAST_CALIBRATED = 20
"""Toxic texts a language needs for a threshold of its own; others share one."""
STEPS, FARTHEST = 128, 64
"""Steps per unit in which raw scores are counted for calibration, and the score from which all count alike."""

# Bytes as hashed: letters in lower case, digits and non-ASCII bytes as they are, other ASCII a space.
_SEEN = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)] + list(range(128, 256)),
                 dtype=np.uint8)
_ODD = 0x100000001B3
_UNODD = pow(_ODD, -1, 1 << 64)
PAD = 1 << HASH_BITS


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features (whole, prefixes) of all words, and how many words come before each text (and the end)."""
    padded = pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), pa.scalar(b" "), b"")
    offsets = np.frombuffer(padded.buffers()[1], dtype=np.int32)[padded.offset:padded.offset + len(padded) + 1]
    seen = _SEEN[np.frombuffer(padded.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]]
    letter = np.concatenate(([False], seen != 32, [False]))
    starts, ends = np.flatnonzero(letter[1:] & ~letter[:-1]), np.flatnonzero(letter[:-1] & ~letter[1:])
    # A polynomial hash of any stretch is a difference of running sums, shifted back to the stretch's start.
    powers = np.cumprod(np.full(len(seen), _ODD, dtype=np.uint64))
    back = np.cumprod(np.full(len(seen), _UNODD, dtype=np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((seen.astype(np.uint64) + np.uint64(1)) * powers)))
    features = np.empty((len(starts), 1 + len(PREFIXES)), dtype=np.int32)
    for k, size in enumerate((None, *PREFIXES)):
        stop = ends if size is None else np.minimum(ends, starts + size)
        h = (sums[stop] - sums[starts]) * back[starts] + np.uint64(k)
        h = (h ^ h >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        features[:, k] = (h >> np.uint64(64 - HASH_BITS)).astype(np.int32)
    return features, np.searchsorted(starts, offsets - offsets[0])


class TextNet:
    """The network's weights and their training; row ``PAD`` of the embeddings means no word and stays zero."""

    def __init__(self, evidence: np.ndarray, seed: int = 0):
        """Small random weights; the first dimension starts as each hashed feature's ``evidence``."""
        rng, units = np.random.default_rng(seed), len(WIDTHS) * FILTERS
        self.embedding = rng.normal(0, 0.01, (PAD + 1, DIMENSIONS)).astype(np.float32)
        self.embedding[:, 0] = np.append(evidence, 0)
        self.embedding[PAD] = 0
        # One row per filter and word it looks at: all filters' first words come before their second ones.
        self.filters = [rng.normal(0, 0.05, (w, FILTERS, DIMENSIONS)).astype(np.float32) for w in WIDTHS]
        for f in self.filters:
            f[:, :, 0] += 1 / (1 + len(PREFIXES))
        self.bias = np.full(units, -1, np.float32)
        self.out = np.full(units, 1 / units, np.float32)
        self.level = np.full(1, -1, np.float32)

    def _responses(self, features: np.ndarray, first: np.ndarray):
        """Responses of every filter at every word, summed embeddings, where words are, and each text's bounds."""
        texts, words = len(first) - 1, len(features)
        # Texts one after another, each with an empty word before it and two after it.
        at = np.arange(1, words + 1) + 3 * np.repeat(np.arange(texts), np.diff(first))
        begin = first[:-1] + 3 * np.arange(texts)
        size = words + 3 * texts
        summed = np.zeros((size + 2, DIMENSIONS), dtype=np.float32)
        summed[at] = sum(self.embedding.take(features[:, k], axis=0) for k in range(features.shape[1]))
        responses = np.concatenate([sum((f[shift] @ summed[shift:shift + size].T for shift in range(len(f))))
                                    for f in self.filters])
        return responses, summed, at, np.column_stack((begin, begin + np.diff(first) + 1))

    def raw(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Scores before calibration, one per text."""
        if len(first) < 2:
            return np.empty(0)
        responses, _, _, bounds = self._responses(features, first)
        best = np.maximum.reduceat(responses, bounds.ravel(), axis=1)[:, ::2]
        return self.out @ np.maximum(best + self.bias[:, None], 0) + self.level

    def fit(self, texts: list[np.ndarray], toxic: np.ndarray, seed: int = 0) -> None:
        """Logistic loss, minimised by Adagrad over shuffled mini-batches."""
        rng = np.random.default_rng(seed)
        weights = [self.embedding, *self.filters, self.bias, self.out, self.level]
        squares = [np.full_like(w, 0.1) for w in weights]
        for _ in range(EPOCHS):
            order = rng.permutation(len(texts))
            for batch in np.split(order, range(BATCH, len(order), BATCH)):
                first = np.concatenate(([0], np.cumsum([len(texts[i]) for i in batch])))
                rows, grads = self._gradients(np.concatenate([texts[i] for i in batch]), first, toxic[batch])
                for k, (weight, square, grad) in enumerate(zip(weights, squares, grads)):
                    part = rows if k == 0 else slice(None)
                    square[part] += grad ** 2
                    weight[part] -= RATE * grad / np.sqrt(square[part])

    def _gradients(self, features: np.ndarray, first: np.ndarray, toxic: np.ndarray):
        """The embedding rows that matter, and gradients for those and all other weights.

        Only the word where a filter responds most passes anything back.
        """
        responses, summed, at, bounds = self._responses(features, first)
        where = np.array([responses[:, a:b].argmax(axis=1) + a for a, b in bounds])
        hidden = np.maximum(responses[np.arange(len(self.bias)), where] + self.bias, 0)
        error = 1 / (1 + np.exp(-(hidden @ self.out + self.level))) - toxic
        back = error[:, None] * self.out * (hidden > 0)
        words, filters = np.zeros_like(summed), [np.zeros_like(f) for f in self.filters]
        for k, f in enumerate(self.filters):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            for shift in range(len(f)):
                place = where[:, own] + shift
                filters[k][shift] = np.einsum("tfd,tf->fd", summed[place], back[:, own])
                np.add.at(words, place, back[:, own, None] * f[shift])
        used = words[at].any(axis=1)
        rows, which = np.unique(features[used], return_inverse=True)
        embedding = np.zeros((len(rows), DIMENSIONS), dtype=np.float32)
        np.add.at(embedding, which.reshape(-1, features.shape[1]), words[at[used]][:, None])
        return rows, [embedding, *filters, back.sum(axis=0), error @ hidden, error.sum(keepdims=True)]


def starting_evidence(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Log-odds that a text with a hashed feature is toxic, against all texts; near 0 for rare features."""
    count = np.zeros((2, PAD))
    for words, label in zip(texts, toxic):
        count[int(label), np.unique(words)] += 1
    share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    return np.log((count[1] + PRIOR * share) / (count[0] + PRIOR * (1 - share)) * (1 - share) / share)


def best_threshold(raw: np.ndarray, toxic: np.ndarray, weight: np.ndarray | float = 1.0) -> float:
    """The raw score with the least weight of errors on either side, in the middle of the gap it lies in."""
    order = np.argsort(raw)
    raw, missed, blamed = raw[order], (toxic * weight)[order], (~toxic * weight)[order]
    missed = np.concatenate(([0], np.cumsum(missed)))
    blamed = np.concatenate((np.cumsum(blamed[::-1])[::-1], [0]))
    edges = np.concatenate(([raw[0] - 2], raw, [raw[-1] + 2]))
    cost = np.where(np.diff(edges) > 0, missed + blamed, np.inf)
    k = int(np.argmin(cost))
    return float((edges[k] + edges[k + 1]) / 2)


@dataclass
class ToxicityModel:
    net: TextNet | None
    languages: LanguageFilter
    thresholds: np.ndarray
    """Raw score that counts as toxic, per language of ``languages``; the last is for all others."""

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; 0.5 and more is toxic."""
        if self.net is None:
            return np.zeros(len(texts))
        raw, language = self.raw(texts)
        return 1 / (1 + np.exp(-np.clip(raw - self.thresholds[language], -30, 30)))

    def raw(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Scores before calibration, and the place of each text's language in ``thresholds``."""
        raw = [self.net.raw(*hashed_words(part)) for part in byte_slices(texts, size=1 << 19)]
        return np.concatenate([*raw, []]), self.languages.predict(texts)[0]


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang", label_col: str = "toxic",
                   per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """A network from up to ``per_class`` texts of each class; rows without text or label are not learned from.

    A fifth of the sample is set aside. With all labelled texts outside the
    sample it calibrates the thresholds. Without texts of both classes the
    model scores every text 0.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic"))
    picked = [known.where(side).orderBy(F.xxhash64("id"), "id").limit(per_class) for side in ("toxic", "NOT toxic")]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = saved(texts.where(F.length("text") <= SAMPLE_CHARS)
                   .join(F.broadcast(picked[0].unionByName(picked[1])), "id"))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, ids, toxic in byte_slices(batch.column("text"), batch.column("id"), batch.column("toxic")):
                features, first = hashed_words(texts)
                words = pa.array([features[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
                yield pa.record_batch([texts, ids, toxic, words], names=["text", "id", "toxic", "words"])

    schema = f"text string, id {sample.schema['id'].dataType.simpleString()}, toxic boolean, words binary"
    rows = sample.select("text", "id", "toxic").mapInArrow(hashed, schema)
    languages = learn_languages(sample)
    found = rows.select(F.xxhash64("id", "text").alias("order"), "toxic", "words").toArrow().sort_by("order")
    toxic = found["toxic"].to_numpy().astype(bool)
    words = [np.frombuffer(w.as_py(), dtype=np.int32).reshape(-1, 1 + len(PREFIXES)) for w in found["words"]]
    model = ToxicityModel(None, languages, np.zeros(len(languages.languages) + 1))
    if len(set(toxic)) < 2:
        return model
    fitted = np.arange(len(words)) % 5 > 0
    learned = [w for w, f in zip(words, fitted) if f]
    model.net = TextNet(starting_evidence(learned, toxic[fitted]))
    model.net.fit(learned, toxic[fitted])
    counts = _score_counts(texts, known, model, found["order"].to_numpy()[fitted])
    model.thresholds = _thresholds(counts, len(model.thresholds))
    return model


def _score_counts(texts: DataFrame, known: DataFrame, model: ToxicityModel, fitted: np.ndarray) -> pa.Table:
    """How many labelled texts there are by language, step of raw score, class, and whether the network was fitted on them.

    ``fitted`` holds the hashes of id and text of those it was fitted on.
    Texts are scored where they lie, and only scores are shuffled to their
    labels. A bitmap of hashed ids, of fixed size, tells which texts surely have
    no label; those aren't scored.
    """
    shared = _shared(texts.sparkSession, model)
    known = known.where("toxic IS NOT NULL")
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_SLOTS)) + 1
    taken = np.zeros(ID_SLOTS, dtype=bool)
    for page, bits in (known.groupBy(F.bitmap_bucket_number(slot).alias("page"))
                       .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect()):
        found = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), bitorder="little")
        taken[(page - 1) * len(found):page * len(found)] = found
    labelled = texts.sparkSession.sparkContext.broadcast(np.packbits(taken))

    @F.arrow_udf("struct<language int, step int, fitted boolean>")
    def place(texts: pa.Array, order: pa.Array, slot: pa.Array) -> pa.Array:
        some = np.flatnonzero(np.unpackbits(labelled.value)[slot.to_numpy() - 1])
        raw, language = shared().raw(texts.take(some))
        step = np.floor(np.clip(raw, -FARTHEST, FARTHEST) * STEPS).astype(np.int32)
        places = pa.StructArray.from_arrays(
            [pa.array(language.astype(np.int32)), pa.array(step), pa.array(np.isin(order.to_numpy()[some], fitted))],
            ["language", "step", "fitted"])
        back = np.full(len(texts), -1)
        back[some] = np.arange(len(some))
        return places.take(pa.array(back, mask=back < 0))

    placed = texts.where("text IS NOT NULL").select("id", place("text", F.xxhash64("id", "text"), slot).alias("place"))
    return (placed.where("place IS NOT NULL").join(known, "id").select("place.*", "toxic")
            .groupBy("language", "step", "fitted", "toxic").count().toArrow())


def _thresholds(counts: pa.Table, size: int) -> np.ndarray:
    """Thresholds by language, from texts the network was not fitted on; one for all where a language has too few.

    Those texts are weighted so that each class has its share of all labelled texts.
    """
    language, toxic, step, fitted, count = (counts[c].to_numpy() for c in ("language", "toxic", "step", "fitted", "count"))
    toxic, fresh, raw = toxic.astype(bool), ~fitted.astype(bool), (step + 0.5) / STEPS
    if len(set(toxic[fresh])) < 2:
        fresh = np.ones(len(fresh), dtype=bool)

    def best(own: np.ndarray) -> float:
        share = [count[own & (toxic == side)].sum() / max(count[own & fresh & (toxic == side)].sum(), 1)
                 for side in (False, True)]
        used = own & fresh
        return best_threshold(raw[used], toxic[used], count[used] * np.where(toxic[used], share[1], share[0]))

    thresholds = np.full(size, best(np.ones(len(fresh), dtype=bool)))
    for k in range(size - 1):
        own = language == k
        if min(count[own & fresh & toxic].sum(), count[own & fresh & ~toxic].sum()) >= LEAST_CALIBRATED:
            thresholds[k] = best(own)
    return thresholds


def _shared(spark: SparkSession, model: ToxicityModel) -> Callable[[], ToxicityModel]:
    """A function that gives the model on any executor."""
    weights = None if model.net is None else vars(model.net)
    shared = spark.sparkContext.broadcast(
        (weights, model.languages.languages, model.languages.table, model.languages.false_rate, model.thresholds))

    def restored() -> ToxicityModel:
        weights, *languages, thresholds = shared.value
        net = None
        if weights is not None:
            net = object.__new__(TextNet)
            vars(net).update(weights)
        return ToxicityModel(net, LanguageFilter(*languages), thresholds)

    return restored


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with ``into``: a score from 0 to 1 of the text alone; 0.5 and more is toxic. Null counts as empty.

    A column named like ``into`` is replaced.
    """
    shared = _shared(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared().score(texts))

    return docs.withColumn(into, score(F.col(text_col)))
