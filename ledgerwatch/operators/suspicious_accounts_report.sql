-- The analyst table of the top-20 fraud senders.
SELECT name_orig AS account, count(*)::BIGINT AS transactions, count(*)::BIGINT AS frauds,
  CAST(100 AS DECIMAL(5,2)) AS fraud_rate_pct, CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume,
  CAST(max(amount) AS DECIMAL(18,2)) AS max_fraud_amount
FROM t WHERE is_fraud GROUP BY name_orig
ORDER BY frauds DESC, total_volume DESC, account LIMIT 20
