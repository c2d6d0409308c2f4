"""Graph jobs against brute force, and approximate jobs against their stated bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

from conftest import tables_dir
from pyspark.sql import functions as F

from ledgerwatch.operators import graph
from ledgerwatch.plans.reporting import loaded_transactions


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    out = {}
    for group in members.values():
        low = min(group)
        for x in group:
            out[x] = (low, len(group))
    return out


def test_components_match_union_find(spark):
    tx = loaded_transactions(spark, tables_dir("odd"))
    transfers = tx.where(F.col("type") == "TRANSFER").select("name_orig", "name_dest").collect()
    want = union_find_components([(r[0], r[1]) for r in transfers])
    got = {r["account_id"]: (r["component_id"], r["component_size"])
           for r in graph.transfer_components(tx).collect()}
    assert got == want


def test_components_on_a_long_chain_and_self_loop(spark):
    # Falling names with the smallest at the far end: the slowest case for passing labels on.
    names = [f"A{i:04d}" for i in range(1000)]
    pairs = list(zip(names[1:], names[:-1])) + [("Z", "Z"), ("Y", "X")]
    edges = spark.createDataFrame(pairs, "a string, b string")
    got = {r["node"]: r["label"] for r in graph.connected_components(edges).collect()}
    assert all(got[n] == "A0000" for n in names)
    assert got["Z"] == "Z" and got["X"] == "X" and got["Y"] == "X"


def test_exposure_hops_match_bfs(spark):
    tx = loaded_transactions(spark, tables_dir("odd"))
    edges = defaultdict(set)
    for r in tx.where(F.col("type").isin("TRANSFER", "CASH_OUT")).select("name_orig", "name_dest").collect():
        edges[r[0]].add(r[1])
    seeds = {r[0] for r in tx.where("is_fraud").select("name_orig").distinct().collect()}
    dist = {s: 0 for s in seeds}
    frontier = set(seeds)
    for hop in (1, 2, 3):
        frontier = {d for s in frontier for d in edges[s]} - set(dist)
        dist.update({d: hop for d in frontier})
    got = {r["account_id"]: r["hops"] for r in graph.fraud_exposure_hops(tx).collect()}
    assert got == dist


def test_mule_chains_brute_force(spark):
    tx = loaded_transactions(spark, tables_dir("sf0.001"))
    rows = tx.select("source_row", "type", "name_orig", "name_dest", "step").collect()
    want = Counter()
    for a in rows:
        if a["type"] != "TRANSFER":
            continue
        for b in rows:
            if b["type"] == "CASH_OUT" and b["name_orig"] == a["name_dest"] and 0 <= b["step"] - a["step"] <= 2:
                want[(a["source_row"], b["source_row"], b["step"] - a["step"])] += 1
    got = Counter((r["transfer_source_row"], r["cash_out_source_row"], r["step_gap"])
                  for r in graph.mule_cash_out_chains(tx).collect())
    assert got == want
