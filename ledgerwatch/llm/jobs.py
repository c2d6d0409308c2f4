"""Jobs over a folder of corpus tables, each a function of (spark, tables_dir).

They run the operators of this package over whole tables and return one row
per document, page or query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import (
    boilerplate,
    contamination,
    language,
    lexical,
    licenses,
    mixing,
    neighbours,
    packing,
    similar_sets,
    token_counts,
    token_files,
    warc,
)
from ledgerwatch.session import new_run_dir

END_OF_TEXT = 2
#: The id that ends each document in packed sequences.
END_OF_PACKED_TEXT = 0


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    net = language.train_on(docs.where(~held_out()))
    return language.predict_language(docs.select("doc_id", held_out().alias("held_out"), "text"), net).drop("text")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it stands in WARC archives written from the table."""
    path = new_run_dir(spark, "page-archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    page = lambda name: F.expr(f"try_cast(regexp_extract({name}, '^<urn:page:(.*)>$', 1) AS BIGINT)")
    return (warc.read_archives(spark, path).where("problem IS NULL")
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much of it stands in benchmark items too, and in which."""
    found = contamination.find_contamination(
        _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    item_ids = F.array_sort(F.col("contamination.items").cast("array<string>"))
    return found.select(
        "doc_id", "contamination.n_words", "contamination.n_hit", F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"), (F.col("contamination.n_hit") > 0).alias("contaminated"),
        "contamination.longest")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, token_counts.default_vocabulary()).select("doc_id", "tokens.n_words", "tokens.n_tokens")


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's text without the lines that many pages of its site share."""
    return boilerplate.remove_boilerplate(_table(spark, tables_dir, "pages"))


def mixed_corpus_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix by source weights takes of every document."""
    return mixing.mixed_sizes(_table(spark, tables_dir, "documents"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token ids, written to files and read back."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, token_files.default_tokenizer(), END_OF_TEXT)
    return token_files.read_token_files(spark, path)


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return similar_sets.similar_documents(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), token_files.default_tokenizer(), END_OF_PACKED_TEXT)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its words."""
    return lexical.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
