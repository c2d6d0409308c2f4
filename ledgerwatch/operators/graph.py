"""Money-movement graph analytics over the transactions.

* Mule chains: a transfer into an account followed within a few hours by a
  cash-out from it. The band condition 0 <= gap <= g becomes an equi-join on
  (account, step) by giving each transfer the g + 1 steps it can pair with;
  no range or cross join, and a busy account's rows spread over its steps.
* Transfer components: connected components by alternating stars; each round
  is two joins and two aggregates over the links, which are checkpointed to
  the shared checkpoint folder.
* Fraud exposure: breadth-first search from fraud senders for a fixed number
  of hops, with an anti-join against the accounts already reached.
Adaptive execution splits a skewed join partition when a hub account holds
many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import broadcast_if_small, cut_lineage


def mule_cash_out_chains(tx: DataFrame, max_gap: int = 2) -> DataFrame:
    """Every (transfer, cash-out) pair through one account within `max_gap` steps."""
    transfers = (tx.where(F.col("type") == "TRANSFER")
                 .select(F.col("source_row").alias("transfer_source_row"),
                         F.col("name_dest").alias("mule_account"),
                         F.col("amount").alias("transfer_amount"),
                         F.col("is_fraud").alias("transfer_fraud"),
                         F.explode(F.sequence(F.lit(0), F.lit(max_gap))).alias("step_gap"),
                         F.col("step").alias("transfer_step")))
    transfers = transfers.withColumn("step", F.col("transfer_step") + F.col("step_gap"))
    cash_outs = (tx.where(F.col("type") == "CASH_OUT")
                 .select(F.col("source_row").alias("cash_out_source_row"),
                         F.col("name_orig").alias("mule_account"),
                         F.col("step"),
                         F.col("amount").alias("cash_out_amount"),
                         F.col("is_fraud").alias("cash_out_fraud")))
    pairs = transfers.join(cash_outs, ["mule_account", "step"])
    return pairs.select(
        "transfer_source_row", "cash_out_source_row", "mule_account",
        "transfer_amount", "cash_out_amount", F.col("step_gap").cast("int").alias("step_gap"),
        (F.col("transfer_fraud") & F.col("cash_out_fraud")).alias("both_fraud"))


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie each node's neighbours (only the larger ones, or only the smaller) to the smallest.

    `edges` holds each link once, as (a, b) with a > b; so does the result.
    """
    if large:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        moved = edges.select(F.col("b").alias("a"), F.col("a").alias("node")).join(low, "a")
        tied = moved.select(F.col("node").alias("a"), F.col("low").alias("b"))
    else:
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        tied = (edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(low.select("a", F.col("low").alias("b"))))
    return tied.where(F.col("a") != F.col("b")).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether each node has either one smaller neighbour and no larger one, or larger ones only."""
    ends = (links.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
            .union(links.select("b", F.lit(0), F.lit(1)))
            .groupBy("node").agg(F.sum("smaller").alias("smaller"), F.sum("larger").alias("larger")))
    return ends.where("smaller > 1 OR smaller = 1 AND larger > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node of the node's component.

    `edges` has columns a and b of one type; direction is ignored, a link to
    itself makes a component of one, and links with a null end are left out.
    Alternating large and small stars shorten every path about by half each
    round, so long chains take a logarithmic number of rounds. The loop ends
    when the links are stars around each component's smallest node.
    """
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    links = cut_lineage(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_stars(links):
        links = cut_lineage(_star(_star(links, large=True), large=False))
    return (nodes.join(links.withColumnRenamed("a", "node"), "node", "left")
            .select("node", F.coalesce("b", "node").alias("label")))


def transfer_components(tx: DataFrame) -> DataFrame:
    """Accounts linked by TRANSFER rows, with their component id and size."""
    edges = (tx.where(F.col("type") == "TRANSFER")
             .select(F.col("name_orig").alias("a"), F.col("name_dest").alias("b")).distinct())
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(broadcast_if_small(sizes), "label")
            .select(F.col("node").alias("account_id"), F.col("label").alias("component_id"),
                    "component_size"))


def fraud_exposure_hops(tx: DataFrame, max_hops: int = 3) -> DataFrame:
    """Accounts within `max_hops` directed money-movement edges of a fraud sender."""
    edges = (tx.where(F.col("type").isin("TRANSFER", "CASH_OUT"))
             .select(F.col("name_orig").alias("src"), F.col("name_dest").alias("dst")).distinct())
    edges = cut_lineage(edges)
    seeds = (tx.where(F.col("is_fraud")).select(F.col("name_orig").alias("account_id"))
             .distinct().withColumn("hops", F.lit(0)))
    reached = cut_lineage(seeds)
    frontier = reached
    for hop in range(1, max_hops + 1):
        nxt = (frontier.select(F.col("account_id").alias("src"))
               .join(edges, "src")
               .select(F.col("dst").alias("account_id")).distinct()
               .join(reached.select("account_id"), "account_id", "left_anti")
               .withColumn("hops", F.lit(hop)))
        frontier = cut_lineage(nxt)
        reached = cut_lineage(reached.union(frontier))
    return reached.select("account_id", F.col("hops").cast("int").alias("hops"))
