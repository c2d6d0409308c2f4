"""Mixing the sources of a corpus to target weights, by thresholds on a hash of each document.

Every document has a fixed place between 0 and 2**60, a hash. A source's share
is taken by a threshold on that place: whole copies of the source first, then
the documents below the threshold once more. The threshold comes from sums by
source and hash bucket. Only the bucket in which the budget runs out is split
further, so nothing is sorted, and a larger budget takes all that a smaller
one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.session import new_run_dir

_PLACE_BITS, _BUCKET_BITS = 60, 12
#: A table of sources up to this size goes to every task; a larger one is joined by shuffling.
BROADCAST_BYTES = 8_000_000


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _place(docs: DataFrame) -> DataFrame:
    """`docs` with _place, which depends on doc_id and text alone."""
    return docs.withColumn("_place", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _PLACE_BITS))


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """`sources` (source, source_size) with each source's target size.

    Sources by code point, null last, weigh as `weights`, repeated. They share
    the sum of all sizes; a target stops at `most` times its source's size, and
    the excess is shared by weight among the others.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # From the source that reaches its cap first: what each unit of weight gets once all before are capped.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    rest, every = order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    unit = (F.sum("source_size").over(every) - before) / F.sum("weight").over(rest)
    level = weighed.withColumn("unit", unit).withColumn("unit", F.when(F.col("cap") >= F.col("unit") * F.col("weight"), F.col("unit")))
    level = level.withColumn("unit", F.max(F.struct(F.col("unit").isNotNull(), -F.col("cap") / F.col("weight"), "unit")).over(every)["unit"])
    return level.select("source", "source_size", F.coalesce(F.least("cap", F.col("unit") * F.col("weight")), "cap").alias("target"))


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> tuple[DataFrame, DataFrame]:
    """(sizes, plan): one row per document with its size and place, and one per source.

    The plan has source, source_size, target, copies (how often the whole source
    is taken) and below (documents placed below it are taken once more).
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "mixing")
    stored = lambda df, name: (df.write.parquet(f"{run}/{name}"), spark.read.parquet(f"{run}/{name}"))[1]
    sizes = stored(_place(docs.select("doc_id", "text", "source")).select("doc_id", "source", word_count("text").alias("size"), "_place"), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (source_targets(totals, weights, most).withColumn("copies", copies.cast("int"))
            .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
            .withColumn("bucket", F.lit(0).cast("long")))
    plan = stored(plan, "plan-0")
    for bits in range(_BUCKET_BITS, _PLACE_BITS + 1, _BUCKET_BITS):
        # Sums in the parts of each source's open bucket, the whole range at first.
        shift = _PLACE_BITS - bits
        parts = (with_plan(sizes, plan.select("source", "bucket"))
                 .where(F.shiftright("_place", shift + _BUCKET_BITS) == F.col("bucket"))
                 .groupBy("source", F.shiftright("_place", shift).alias("part")).agg(F.sum("size").alias("held"), F.count(F.lit(1)).alias("docs")))
        spent = F.sum("held").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        joined = plan.select(F.col("source").alias("s"), "budget").join(parts.withColumn("spent", spent), F.col("s").eqNullSafe(F.col("source")), "left")
        # The budget runs out in the first part that takes the sum beyond it.
        over = joined.where(F.col("spent") > F.col("budget")).groupBy("s").agg(F.min(F.struct("part", "spent", "held", "docs")).alias("open"))
        plan = stored(plan.join(over, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "copies",
            (F.col("budget") - F.coalesce(F.col("open.spent") - F.col("open.held"), F.lit(0))).alias("budget"),
            # Without such a part, the rest of the bucket fits.
            F.coalesce("open.part", F.shiftleft(F.col("bucket") + 1, _BUCKET_BITS)).alias("bucket"),
            F.coalesce("open.held", F.lit(0)).alias("held"), F.coalesce("open.docs", F.lit(0)).alias("docs")), f"plan-{bits}")
        if plan.where("docs > 1").limit(1).count() == 0:
            break
    # What is left in the open bucket is one document (or rows alike): it goes where the sum comes nearer to the target.
    last = F.col("bucket") + F.when(2 * F.col("budget") > F.col("held"), 1).otherwise(0)
    return sizes, plan.select("source", "source_size", "target", "copies", F.shiftleft(last, shift).alias("below"))


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """`docs` with the columns of `plan`, which has one row per source, joined also where source is null."""
    size = plan.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()[0] or 0
    side = plan.withColumnRenamed("source", "_source")
    side = F.broadcast(side) if size <= BROADCAST_BYTES else side
    return docs.join(side, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _repeats() -> Column:
    return F.col("copies") + (F.col("_place") < F.col("below")).cast("int")


def mixed_sizes(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """What the mix takes of each row of `docs` (doc_id, text, source): size, source_size, target, taken.

    Sizes count words. taken is a whole multiple of size, up to `most` times. A
    null text has size 0, null is a source of its own, and rows alike in doc_id
    and text are taken alike. Other columns of `docs` are ignored.
    """
    sizes, plan = mixing_plan(docs, weights, most)
    return with_plan(sizes, plan).select("doc_id", "size", "source_size", "target", (F.col("size") * _repeats()).alias("taken"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The mixed corpus: rows of `docs` with their own columns, as often as the mix takes them."""
    _, plan = mixing_plan(docs, weights, most)
    plan = plan.select("source", F.col("copies").alias("_copies"), F.col("below").alias("_below"))
    taken = F.col("_copies") + (F.col("_place") < F.col("_below")).cast("int")
    return (with_plan(_place(docs), plan).withColumn("_turn", F.explode(F.array_repeat(F.lit(1), taken))).select(*docs.columns))
