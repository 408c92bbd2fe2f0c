"""Corpus jobs over a folder of tables: each takes the session and the folder and returns a DataFrame.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
toxic), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding,
label) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import (alignment, chat, exact_dedup, language, main_text, mixing, packing, simhash, toxicity, url_rules,
                          vector_dedup, vector_search, whitening)
from innsight.llm.text import saved, stored, word_count
from innsight.session import read_table

MIX_WEIGHTS, MIX_SHARE, MIX_ROUNDS = (5, 2, 1), 1.5, 2
"""Weights of the sources in turn, the mix's size against the corpus, and how often a document may be taken."""
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by id, that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it is in."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's length in words, padded length, batch and place in it."""
    docs = read_table(spark, folder, "documents").select("doc_id", word_count(F.col("text")).alias("words"))
    return packing.pack(saved(docs), F.col("words")).select("doc_id", "pack.*")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: turns, text to learn from, and length."""
    formatted = chat.format_conversations(turns)
    schema = (f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
              "loss_chars long, loss_sha256 string, formatted_chars long")
    return formatted.mapInArrow(_digests, schema)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("loss_spans")):
            text = text.as_py()
            turns = chat.parse(text)
            learned = "".join(chat.unescape(text[s["start"]:s["end"]]) for s in spans.as_py())
            rows.append((len(turns), _sha256("".join(f"{role}\n{said}\n" for role, said in turns)), len(learned),
                         _sha256(learned), len(text)))
        columns = list(zip(*rows)) or [()] * 5
        types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.record_batch([batch.column("conv_id"), *map(pa.array, columns, types)],
                              names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                     "formatted_chars"])


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes, and its source's target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mix = mixing.mix(saved(docs), F.col("words"), MIX_WEIGHTS, MIX_SHARE, MIX_ROUNDS)
    return mix.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                      (F.size("mix.times") * F.col("mix.size")).alias("taken"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by filters learned from those not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.col("language.lang").alias("lang_pred"), "language.score")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model learned from the labels of documents not held out."""
    return toxicity.learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, by a network learned from those not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and the rule that says so."""
    pages = read_table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(pages.select("page_id", "url"), rules, url_rules.page_aliases(pages))
    return judged.select("page_id", "judged.*")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and the document that stays."""
    groups = exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.col("digest").alias("text_sha256"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's number of near duplicates with its label, and their group."""
    return vector_dedup.vector_groups(read_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings of highest inner product with every hundredth one, on a grid of 1024 steps a unit."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whitening.grid(F.col("embedding"), 1024).alias("x"))
    return vector_search.top_matches(vectors, 10, "id % 100 = 0").withColumnRenamed("id", "vec_id")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 axes of greatest variance, one row each, whitened.

    Embeddings are put on a grid of 64 steps a unit. ``deviation`` is null
    where it doesn't fit a long.
    """
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whitening.grid(F.col("embedding"), 64, 1_000_000).alias("x"))
    rows = whitening.whiten(vectors, 16)
    return rows.select(F.col("id").alias("vec_id"), "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error",
                       F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers line up in every document, and how usual its links are in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    aligned = alignment.align_tokens(docs, tokenizers).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", F.size("ends").cast("long").alias("n_groups"),
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links")
    return alignment.link_support(stored(aligned, "aligned_tokens")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
