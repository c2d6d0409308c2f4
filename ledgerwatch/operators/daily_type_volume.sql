-- Rows, volume and fraud per (simulated day, type).
SELECT CAST(step // 24 + 1 AS INTEGER) AS simulated_day, type, count(*)::BIGINT AS total_count,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume, sum(is_fraud::INT)::BIGINT AS fraud_count
FROM t GROUP BY 1, 2 ORDER BY 1, 2
