"""The corpus pipeline and jobs over tables with odd rows."""

import corpus_pipeline
import duckdb
import pytest
from pyspark.sql import functions as F

from innsight.llm import queries, reference_sql

from conftest import rows, sql_rows


def test_each_stage_keeps_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("_tie", F.lit("own"))
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, sf0001).cache()
        last = name == corpus_pipeline.STAGES[-1][0]
        assert kept.columns == [*docs.columns, "pack"] if last else kept.schema == docs.schema
        assert kept.count() >= 0.7 * docs.count()
        assert stage(spark, docs.limit(0), sf0001).count() == 0
        docs = kept


def test_run_over_tables_with_nulls(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() > 0 and packed.where("pack.batch IS NULL").count() == 0


def test_batches_follow_the_mix(spark, sf0001, work):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    corpus_pipeline.mixed_sources(spark, docs, sf0001).write.parquet(work)
    packed = corpus_pipeline.packed(spark, spark.read.parquet(work), sf0001).select("doc_id", "pack.*").collect()
    places, sizes = {}, {}
    for r in packed:
        bucket, batch = map(int, r["batch"].split("-"))
        sizes[bucket] = sizes.get(bucket, 0) + 1
        places.setdefault((bucket, r["doc_id"]), []).append(batch * (65536 // max(1, r["length"])) + r["slot"])
    apart = [abs(at[0] - at[1]) / sizes[bucket] for (bucket, _), at in places.items() if len(at) == 2 and sizes[bucket] > 9]
    assert len(apart) > 20 and sum(apart) / len(apart) > 0.3


@pytest.mark.parametrize("job, table", [
    (queries.near_duplicate_documents, "documents"), (queries.packed_documents, "documents"), (queries.mixed_documents, "documents"),
    (queries.page_texts, "pages"), (queries.document_languages, "documents"), (queries.document_toxicity, "documents"),
    (queries.judged_pages, "pages"), (queries.duplicate_documents, "documents"), (queries.duplicate_vectors, "embeddings")])
def test_jobs_return_every_row_of_tables_with_nulls(spark, odd, job, table):
    ids = {"documents": "doc_id", "pages": "page_id", "embeddings": "vec_id"}[table]
    given = spark.read.parquet(f"{odd}/{table}.parquet").select(ids)
    found = job(spark, odd).select(ids)
    assert sorted(r[0] for r in found.collect()) == sorted(r[0] for r in given.collect())


def test_conversation_digests(spark):
    # Turns made up for the test.
    turns = spark.createDataFrame([(1, 1, "assistant", "é"), (1, 0, "user", None)], "conv_id long, turn long, role string, text string")
    row = queries.conversation_digests(turns).first()
    assert (row["n_turns"], row["loss_chars"]) == (2, 1)
    assert row["turns_sha256"] == queries._sha256("user\n\nassistant\né\n") and row["loss_sha256"] == queries._sha256("é")


def test_duplicate_documents_equal_their_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{odd}/documents.parquet')")
    found = queries.duplicate_documents(spark, odd)
    assert rows(found) == sql_rows(con, reference_sql.DUPLICATE_DOCUMENTS, found.columns)
