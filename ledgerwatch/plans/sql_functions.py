"""The account score as a SQL table function.

`register_score_function` defines `<name>(account STRING)` over a table or
view of transactions, so analysts can write
`SELECT * FROM account_risk_score('C123')`. Like the DataFrame scorer, it
always returns exactly one row, also for an account with no rows: the
measures are aggregated in a subquery (a global aggregate yields a row even
for no input) and the parameter is added outside it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerwatch.config import DEFAULT_SCORE, ScoreRules

_TEMPLATE = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(p_account STRING)
RETURNS TABLE (account_id STRING, risk_score INT, risk_level STRING, total_txns BIGINT,
               fraud_txns BIGINT, avg_amount DECIMAL(18,2), max_amount DECIMAL(18,2),
               has_balance_drain BOOLEAN)
RETURN
SELECT p_account,
       CAST(least(points, {cap}) AS INT),
       CASE WHEN points >= {high_from} THEN 'HIGH' WHEN points >= {medium_from} THEN 'MEDIUM'
            ELSE 'LOW' END,
       total_txns, fraud_txns,
       CAST(CAST(CASE WHEN cents < 0 THEN -1 ELSE 1 END
                 * ((2 * abs(cents) + total_txns) div (2 * nullif(total_txns, 0))) AS DECIMAL(38,0))
            * 0.01 AS DECIMAL(18,2)),
       CAST(max_amount AS DECIMAL(18,2)),
       has_balance_drain
FROM (
  SELECT *,
         CAST(total_amount * 100 AS DECIMAL(38,0)) AS cents,
         CASE WHEN fraud_txns > 0 THEN {fraud_points} ELSE 0 END
         + CASE WHEN has_balance_drain THEN {drain_points} ELSE 0 END
         + CASE WHEN total_amount > {high_mean} * total_txns THEN {high_mean_points}
                WHEN total_amount > {medium_mean} * total_txns THEN {medium_mean_points}
                ELSE 0 END
         + CASE WHEN total_txns < {few} THEN {few_points} ELSE 0 END AS points
  FROM (
    SELECT count(*) AS total_txns,
           sum(CAST(is_fraud AS BIGINT)) AS fraud_txns,
           sum(amount) AS total_amount,
           max(amount) AS max_amount,
           bool_or(balance_orig_before > 0 AND balance_orig_after = 0) AS has_balance_drain
    FROM {table}
    WHERE name_orig = p_account
  ) measures
) scored
"""


def register_score_function(spark: SparkSession, table: str,
                            name: str = "account_risk_score",
                            rules: ScoreRules = DEFAULT_SCORE) -> str:
    """Define the SQL table function `name` scoring one account of `table`."""
    spark.sql(_TEMPLATE.format(
        name=name, table=table, cap=rules.cap, high_from=rules.high_level_from,
        medium_from=rules.medium_level_from, fraud_points=rules.fraud_points,
        drain_points=rules.drain_points, high_mean=rules.high_mean_amount,
        high_mean_points=rules.high_mean_points, medium_mean=rules.medium_mean_amount,
        medium_mean_points=rules.medium_mean_points, few=rules.few_txns,
        few_points=rules.few_txns_points))
    return name
