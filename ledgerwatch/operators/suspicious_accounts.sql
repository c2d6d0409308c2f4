-- Top 20 senders by fraud rows, then fraud volume, then name; fraud rows only.
SELECT account_id, total_transactions, fraud_count,
  CAST(CAST((2 * fraud_count::HUGEINT * 10000 + total_transactions) // (2 * total_transactions) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS personal_fraud_rate_pct,
  total_volume,
  CAST(CAST(sign(total_volume) * ((2 * abs(CAST(total_volume * 100 AS HUGEINT)) + total_transactions) // (2 * total_transactions)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_amount,
  max_fraud_amount, transfer_count, cash_out_count
FROM (
  SELECT name_orig AS account_id, count(*)::BIGINT AS total_transactions, sum(is_fraud::INT)::BIGINT AS fraud_count,
    CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume, CAST(max(amount) AS DECIMAL(18,2)) AS max_fraud_amount,
    count(*) FILTER (WHERE type = 'TRANSFER')::BIGINT AS transfer_count,
    count(*) FILTER (WHERE type = 'CASH_OUT')::BIGINT AS cash_out_count
  FROM t WHERE is_fraud GROUP BY name_orig
)
ORDER BY fraud_count DESC, total_volume DESC, account_id
LIMIT 20
