"""The corpus jobs and the pipeline over the smallest tables."""

from __future__ import annotations

import os

import duckdb
import pytest

import corpus_pipeline
from ledgerwatch.llm import jobs

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def rows_of(table):
    return duckdb.sql(f"SELECT count(*) FROM '{TABLES}/{table}.parquet'").fetchall()[0][0]


@pytest.mark.parametrize(("job", "table"), [
    (jobs.language_prediction, "documents"), (jobs.page_archives, "pages"), (jobs.license_scan, "documents"),
    (jobs.benchmark_contamination, "documents"), (jobs.document_token_counts, "documents"), (jobs.pages_without_boilerplate, "pages"),
    (jobs.mixed_corpus_sizes, "documents"), (jobs.token_id_files, "documents"), (jobs.similar_document_groups, "documents")])
def test_one_row_for_each_of_the_table(spark, job, table):
    assert job(spark, TABLES).count() == rows_of(table)


def test_twenty_neighbours_for_each_query(spark):
    queries = duckdb.sql(f"SELECT count(*) FROM '{TABLES}/embeddings.parquet' WHERE vec_id % 20 = 0").fetchall()[0][0]
    assert jobs.vector_neighbours(spark, TABLES).count() == 20 * queries


def test_held_out_documents_keep_their_language(spark):
    labels = dict(duckdb.sql(f"SELECT doc_id, lang FROM '{TABLES}/documents.parquet' WHERE lang IS NOT NULL").fetchall())
    held = [r for r in jobs.language_prediction(spark, TABLES).where("held_out").collect() if r.doc_id in labels]
    assert sum(r.lang_pred == labels[r.doc_id] for r in held) >= 0.9 * len(held) > 0


def test_one_row_of_each_group_of_near_copies_stays(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(40))
    rows = [(1, text("a")), (1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (None, text("c")),
            (3, text("d")), (9, text("e") + " more"), (5, text("d")), (5, text("e")), (7, text("f")), (None, text("f")), (6, text("f")), (8, text("g"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.one_of_near_copies(spark, docs, TABLES)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [
        (1, text("a")), (None, text("b")), (None, text("c")), (3, text("d")), (5, text("e")), (6, text("f")), (8, text("g"))]


def test_stages_keep_columns_and_last_one_reads_the_files(spark):
    docs = spark.read.parquet(f"{TABLES}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, TABLES).cache()
        assert docs.columns == columns
        assert 0.5 * kept < docs.count() <= kept, name
    assert corpus_pipeline.run(spark, TABLES).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_pipeline_keeps_documents_when_none_has_a_label(spark):
    docs = spark.createDataFrame([(k, f"some words {k}") for k in range(20)], "doc_id long, text string").selectExpr("*", "CAST(NULL AS STRING) AS lang")
    assert corpus_pipeline.known_language(spark, docs, TABLES).count() == 20
