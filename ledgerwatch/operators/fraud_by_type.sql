-- Per type: count, volume, fraud, fraud rate, exact mean and share of all rows.
SELECT transaction_type, total_count, total_volume, fraud_count,
  CAST(CAST((2 * fraud_count::HUGEINT * 1000000 + total_count) // (2 * total_count) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(8,4)) AS fraud_rate_pct,
  CAST(CAST(sign(total_volume) * ((2 * abs(CAST(total_volume * 100 AS HUGEINT)) + total_count) // (2 * total_count)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_amount,
  CAST(CAST((2 * total_count::HUGEINT * 10000 + all_rows) // (2 * all_rows) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS pct_of_total_txns
FROM (
  SELECT type AS transaction_type, count(*)::BIGINT AS total_count,
    CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume, sum(is_fraud::INT)::BIGINT AS fraud_count,
    sum(count(*)) OVER () AS all_rows
  FROM t GROUP BY type
)
ORDER BY total_volume DESC, transaction_type
