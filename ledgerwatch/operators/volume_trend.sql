-- Per simulated day (step div 24 + 1): rows, volume, fraud, distinct senders.
SELECT CAST(step // 24 + 1 AS INTEGER) AS simulated_day, count(*)::BIGINT AS daily_transactions,
  CAST(sum(amount) AS DECIMAL(28,2)) AS daily_volume, sum(is_fraud::INT)::BIGINT AS daily_fraud,
  count(DISTINCT name_orig)::BIGINT AS active_customers
FROM t GROUP BY 1 ORDER BY 1
