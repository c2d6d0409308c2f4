-- Per hour of day (step mod 24): rows, volume, fraud and exact fraud rate.
SELECT hour_of_day, total_count, total_volume, fraud_count,
  CAST(CAST((2 * fraud_count::HUGEINT * 1000000 + total_count) // (2 * total_count) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(8,4)) AS fraud_rate_pct
FROM (
  SELECT CAST(step % 24 AS INTEGER) AS hour_of_day, count(*)::BIGINT AS total_count,
    CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume, sum(is_fraud::INT)::BIGINT AS fraud_count
  FROM t GROUP BY 1
)
ORDER BY hour_of_day
