"""ledgerwatch: fraud analytics over mobile-money payment extracts, built on Spark.

The package loads raw extract lines, validates and enriches them into a
transactions table, computes exact fraud KPIs, scores accounts, applies
audited analyst corrections and keeps streaming views current as files land.

Layout:
  functions/  Column builders: parsing, quality rules, tiers, exact ratios.
  sources/    Readers for extract tables, CSV files and JDBC databases.
  operators/  DataFrame -> DataFrame transformations (KPIs, scoring, audit, graph).
  plans/      Jobs that read input tables, run operators and write results.
  streaming/  Incremental, restartable file ingest and live KPI upkeep.
"""

__version__ = "0.1.0"
