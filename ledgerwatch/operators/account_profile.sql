-- Per sender: rows, fraud rows, exact mean, largest amount, any drain.
SELECT name_orig AS account_id, count(*)::BIGINT AS total_txns, sum(is_fraud::INT)::BIGINT AS fraud_txns,
  CAST(CAST(sign(sum(amount)) * ((2 * abs(CAST(sum(amount) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_amount,
  CAST(max(amount) AS DECIMAL(18,2)) AS max_amount,
  bool_or(balance_orig_before > 0 AND balance_orig_after = 0) AS has_balance_drain
FROM t GROUP BY name_orig
