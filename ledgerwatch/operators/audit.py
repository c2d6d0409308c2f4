"""Audited changes to the transactions table.

An UPDATE logs each affected row's image after the change and no old image; a
DELETE logs each removed row's image before removal and no new image. An
update that changes nothing is still logged; inserts are not. An update does
not recompute balance_delta or risk_tier.

Analyst change requests are applied in order of (requested_at, change_id). The
ordering only matters among requests for the same source record, so the
sequential semantics become set operations keyed by source_row:
  * a record's first DELETE ends its history; later requests find nothing;
  * an UPDATE's image is, per field, the latest non-NULL new value among the
    record's effective updates up to it, else the loaded value;
  * the corrected table keeps each record's last image, or drops it.
The per-record running values are a segmented scan over the requests,
range-partitioned so a record with very many requests is split over several
tasks; the transactions are touched by one join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from ledgerwatch.functions.rules import risk_tier
from ledgerwatch.session import broadcast_if_small, cut_lineage

AUDITED_TABLE = "transactions"

# JSON images keep NULL fields and full microsecond timestamps.
JSON_IMAGE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


# Request fields and the table columns they correct.
CORRECTABLE = {"new_is_fraud": "is_fraud", "new_is_flagged_fraud": "is_flagged_fraud",
               "new_amount": "amount"}


def audited_update(tx: DataFrame, condition: Column, assignments: dict[str, Column],
                   now: dt.datetime, user: str) -> tuple[DataFrame, DataFrame]:
    """(updated table, audit entries). Condition and assignments see the old row;
    a row matches only when the condition is true (NULL counts as false)."""
    matched = F.coalesce(condition, F.lit(False))
    new_values = [(F.when(matched, assignments[c]).otherwise(F.col(c)).cast(tx.schema[c].dataType)
                   if c in assignments else F.col(c)).alias(c) for c in tx.columns]
    updated = tx.select(*new_values)
    images = tx.where(matched).select(
        *[(assignments[c].cast(tx.schema[c].dataType) if c in assignments else F.col(c)).alias(c)
          for c in tx.columns])
    return updated, _image_entries(images, "UPDATE", now, user)


def audited_delete(tx: DataFrame, condition: Column, now: dt.datetime,
                   user: str) -> tuple[DataFrame, DataFrame]:
    """(table without the matching rows, audit entries with each removed row's image)."""
    matched = F.coalesce(condition, F.lit(False))
    return tx.where(~matched), _image_entries(tx.where(matched), "DELETE", now, user)


def _image_entries(images: DataFrame, operation: str, now: dt.datetime, user: str) -> DataFrame:
    """Entries with typed images: `image` is the logged row, the other side is absent."""
    image = F.struct(*[F.col(c) for c in images.columns])
    return images.select(
        F.lit(operation).alias("operation"),
        F.lit(operation == "UPDATE").alias("new_image_present"),
        F.lit(operation == "DELETE").alias("old_image_present"),
        image.alias("image"),
        F.lit(now).cast(TimestampNTZType()).alias("changed_at"),
        F.lit(user).alias("changed_by"))


def to_audit_rows(entries: DataFrame, first_id: int, table_name: str = AUDITED_TABLE) -> DataFrame:
    """Audit-log rows: JSON images (old for DELETE, new for UPDATE), ids from `first_id`."""
    json_image = F.to_json(F.col("image"), JSON_IMAGE_OPTIONS)
    return entries.select(
        (F.lit(first_id).cast("bigint") + F.monotonically_increasing_id()).alias("audit_id"),
        F.lit(table_name).alias("table_name"),
        F.col("operation"),
        F.when(F.col("operation") == "DELETE", json_image).alias("old_data"),
        F.when(F.col("operation") == "UPDATE", json_image).alias("new_data"),
        F.col("changed_at"), F.col("changed_by"))


# -- analyst change requests --------------------------------------------------

def _order_key() -> Column:
    return F.struct(F.col("requested_at"), F.col("change_id"))


def running_last(df: DataFrame, key: str, order: list[str], fields: list[str],
                 segments: int | None = None) -> DataFrame:
    """Add `<field>_run`: the latest non-NULL value of each field up to and
    including the row, among rows of the same `key`, in `order`.

    A window partitioned by `key` would hold all of a key's rows in one task.
    Instead rows are range-partitioned on (key, order), which splits a key
    with very many rows over several segments; each segment runs its own
    window, and a summary of each segment's last values (one row per key and
    segment) carries the values across segment borders.
    """
    spark = df.sparkSession
    n = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored before use: each run of a range partitioning samples borders of its own.
    seg = cut_lineage(df.repartitionByRange(n, key, *order)
                      .withColumn("_segment", F.spark_partition_id()))
    within = (Window.partitionBy(key, "_segment").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for f in fields:
        seg = seg.withColumn(f"_{f}_in", F.last(f, ignorenulls=True).over(within))
    ordered = F.struct(*[F.col(c) for c in order])
    summary = seg.groupBy(key, "_segment").agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), ordered)).alias(f"_{f}_last")
          for f in fields])
    before = (Window.partitionBy(key).orderBy("_segment")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(
        key, "_segment",
        *[F.last(f"_{f}_last", ignorenulls=True).over(before).alias(f"_{f}_carry")
          for f in fields])
    out = seg.join(carry, [key, "_segment"], "left")
    for f in fields:
        out = out.withColumn(f"{f}_run", F.coalesce(F.col(f"_{f}_in"), F.col(f"_{f}_carry")))
    return out.drop("_segment", *[f"_{f}_in" for f in fields],
                    *[f"_{f}_carry" for f in fields])


def plan_requests(tx: DataFrame, requests: DataFrame, segments: int | None = None) -> DataFrame:
    """Every distinct request with its outcome.

    Adds `outcome` ('applied', 'no_target', 'unknown_row', 'already_deleted')
    and, for applied requests, the record's running values after the request
    (`run_is_fraud`, `run_is_flagged_fraud`, `run_amount`; NULL = unchanged).
    """
    reqs = requests.dropDuplicates(["change_id"])
    # Which targets exist: filter the table by the (small) set of requested
    # records first, so only their rows are shuffled for the distinct.
    targets = reqs.select("source_row").where(F.col("source_row").isNotNull()).distinct()
    known = (tx.select("source_row")
             .join(broadcast_if_small(targets), "source_row", "left_semi")
             .distinct()
             .withColumn("_known", F.lit(True)))
    reqs = reqs.join(known, "source_row", "left")
    first_delete = (reqs.where((F.col("action") == "DELETE") & F.col("_known"))
                    .groupBy("source_row").agg(F.min(_order_key()).alias("_first_delete")))
    reqs = reqs.join(first_delete, "source_row", "left")
    outcome = (F.when(F.col("source_row").isNull(), F.lit("no_target"))
               .when(F.col("_known").isNull(), F.lit("unknown_row"))
               .when(F.col("_first_delete").isNotNull() & (_order_key() > F.col("_first_delete")),
                     F.lit("already_deleted"))
               .otherwise(F.lit("applied")))
    reqs = reqs.withColumn("outcome", outcome)
    applied = F.col("outcome") == "applied"
    for field, column in CORRECTABLE.items():
        reqs = reqs.withColumn(f"_new_{column}",
                               F.when(applied & (F.col("action") == "UPDATE"), F.col(field)))
    reqs = running_last(reqs, "source_row", ["requested_at", "change_id"],
                        [f"_new_{c}" for c in CORRECTABLE.values()], segments)
    for column in CORRECTABLE.values():
        reqs = reqs.withColumn(f"run_{column}", F.when(applied, F.col(f"_new_{column}_run")))
    reqs = reqs.drop(*[f"_new_{c}" for c in CORRECTABLE.values()],
                     *[f"_new_{c}_run" for c in CORRECTABLE.values()])
    return reqs.drop("_known", "_first_delete")


def correction_entries(tx: DataFrame, planned: DataFrame, user: str | None = None) -> DataFrame:
    """One entry per applied request and affected row, with the row's logged image.

    `changed_by` is who requested the change, else `user`, else the user running the job.
    """
    default = F.current_user() if user is None else F.lit(user)
    applied = planned.where(F.col("outcome") == "applied").select(
        "change_id", "source_row", "action", "requested_at",
        F.coalesce(F.col("requested_by"), default).alias("changed_by"),
        *[f"run_{c}" for c in CORRECTABLE.values()])
    hit = tx.join(broadcast_if_small(applied), "source_row", "inner")
    image_cols = [(F.coalesce(F.col(f"run_{c}"), F.col(c)).cast(tx.schema[c].dataType)
                   if c in CORRECTABLE.values() else F.col(c)).alias(c) for c in tx.columns]
    return hit.select("change_id", F.col("action").alias("operation"), "requested_at", "changed_by",
                      F.struct(*image_cols).alias("image"))


def corrected_table(tx: DataFrame, planned: DataFrame) -> DataFrame:
    """The table after all requests: last image per record, deleted records gone."""
    applied = planned.where(F.col("outcome") == "applied")
    final = applied.groupBy("source_row").agg(
        F.max_by(F.struct(*[F.col(f"run_{c}").alias(c) for c in CORRECTABLE.values()]),
                 _order_key()).alias("_final"),
        F.bool_or(F.col("action") == "DELETE").alias("_deleted"))
    joined = tx.join(broadcast_if_small(final), "source_row", "left")
    kept = joined.where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    return kept.select(*[(F.coalesce(F.col(f"_final.{c}"), F.col(c)).cast(tx.schema[c].dataType)
                          if c in CORRECTABLE.values() else F.col(c)).alias(c)
                         for c in tx.columns])


def quarantined_requests(planned: DataFrame) -> DataFrame:
    """Requests that affected no row, with the reason."""
    return (planned.where(F.col("outcome") != "applied")
            .select("change_id", "source_row", "action", F.col("outcome").alias("reason")))


def activity_by_user(entries: DataFrame) -> DataFrame:
    """Per user: logged updates and deletes, the requests behind them and the records they changed."""
    return entries.groupBy("changed_by").agg(
        F.count_if(F.col("operation") == "UPDATE").alias("updates"),
        F.count_if(F.col("operation") == "DELETE").alias("deletes"),
        F.count_distinct("change_id").alias("requests"),
        F.count_distinct("image.source_row").alias("records"))


def stale_risk_tiers(tx: DataFrame) -> DataFrame:
    """Rows whose stored risk tier is not the one their present values give."""
    return (tx.select("source_row", "type", "amount", F.col("risk_tier").alias("stored_tier"),
                      risk_tier().alias("current_tier"))
            .where(~F.col("stored_tier").eqNullSafe(F.col("current_tier"))))


def contradictory_corrections(requests: DataFrame) -> DataFrame:
    """Records and fields for which update requests set different values, with the value set last."""
    updates = requests.dropDuplicates(["change_id"]).where(
        (F.col("action") == "UPDATE") & F.col("source_row").isNotNull())
    values = updates.select("source_row", "requested_by", _order_key().alias("at"), F.inline(F.array(*[
        F.struct(F.lit(column).alias("field"), F.col(field).cast("string").alias("value"))
        for field, column in CORRECTABLE.items()]))).where(F.col("value").isNotNull())
    return (values.groupBy("source_row", "field").agg(
        F.count_distinct("value").alias("distinct_values"), F.count(F.lit(1)).alias("requests"),
        F.count_distinct("requested_by").alias("analysts"), F.max_by("value", "at").alias("last_value"))
        .where(F.col("distinct_values") > 1))
