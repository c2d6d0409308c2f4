"""A training corpus from raw documents: five stages, each on all that the one before it kept.

Documents without a recognisable language go; of near copies one stays; those
that hold benchmark passages go; sources are mixed to their weights; and what is
left becomes token ids in files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import contamination, jobs, language, mixing, similar_sets, token_files
from ledgerwatch.session import Scratch, broadcast_if_small, new_run_dir

#: Rows that tasks hand to Python at a time.
TEXTS_AT_ONCE = 1000


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the network can name, which it learns from the labels in `docs`; all, if there are no labels."""
    # For this and all later stages: Spark's 10,000 whole texts at once take too much of a task's memory.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
    net = language.train_on(docs.where(~jobs.held_out()))
    if net is None:
        return docs
    named = language.predict_language(docs.withColumn("_all", F.struct(*docs.columns)).select("_all", "text"), net)
    return named.where("lang_pred != 'und'").select("_all.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest doc_id, null last.

    A doc_id may be null or repeat, so rows are known by a hash of doc_id and
    text; of rows that share both, any one stays. Rows without words have no copies.
    """
    scratch = Scratch(spark, "near-copies")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("_row"), F.struct(*docs.columns).alias("_all"))
    groups = similar_sets.similar_documents(rows.select(F.col("_row").alias("doc_id"), "_all.text")).where("n_shingles > 0")
    small = lambda df: broadcast_if_small(df, similar_sets.BROADCAST_BYTES)
    # Groups of one row need no choice.
    several = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group"))
    several = scratch.store(several.union(several.select("_group", "_group")).distinct(), "several")
    several = scratch.store(rows.select("_row", "_all.doc_id").join(small(several), "_row").distinct(), "groups")
    first = several.groupBy("_group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    copies = scratch.store(several.select("_row").join(first, "_row", "left_anti"), "copies")
    kept = rows.join(small(copies), "_row", "left_anti")
    repeated = groups.groupBy(F.col("doc_id").alias("_row")).count().where("count > 1").select("_row")
    repeated = scratch.store(repeated.join(copies, "_row", "left_anti"), "repeated")
    if not repeated.isEmpty():
        once = kept.join(small(repeated), "_row", "left_semi").dropDuplicates(["_row"])
        kept = kept.join(small(repeated), "_row", "left_anti").union(once)
    return kept.select("_all.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item."""
    return contamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What the token-id files hold: for each document its place, its number of ids and their checksum."""
    path = new_run_dir(spark, "corpus-token-files")
    token_files.write_token_files(docs, path, token_files.default_tokenizer(), jobs.END_OF_TEXT)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("language identification", known_language),
    ("near copies", one_of_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written to the shared folder and read again."""
    path = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
