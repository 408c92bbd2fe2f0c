"""A training corpus from raw documents: filter, deduplicate, mix and pack.

``run(spark, folder)`` applies the stages to the folder's ``documents``. Each
stage takes the session, the documents its predecessor kept and the folder;
what it returns is written as Parquet and read again, so a lost executor never
sets back more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.llm import exact_dedup, mixing, packing, queries, simhash, toxicity
from innsight.llm.text import file_order, free_name, word_count
from innsight.session import new_work_dir, read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    score = free_name(docs, "_score")
    model = queries.toxicity_model(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model, into=score).where(F.col(score) < 0.5).drop(score)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the order of a mix with weighted sources, some of them taken twice."""
    return mixing.mixed(docs, word_count(F.col("text")), queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MIX_ROUNDS)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their length, batch and place in it, in a column ``pack``; batches follow the order of the mix."""
    return packing.pack(docs, word_count(F.col("text")), into=free_name(docs, "pack"), order=file_order(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed corpus made from the folder's ``documents``."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{work}/{k}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
