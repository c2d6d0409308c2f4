-- Nine portfolio measures over t; exact half-away-from-zero percentages and mean.
SELECT
  count(*)::BIGINT AS total_transactions,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume,
  sum(is_fraud::INT)::BIGINT AS total_fraud_cases,
  CAST(CAST((2 * sum(is_fraud::INT)::HUGEINT * 1000000 + count(*)) // (2 * NULLIF(count(*), 0)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(8,4)) AS fraud_rate_pct,
  sum(is_flagged_fraud::INT)::BIGINT AS total_flagged,
  CAST(CAST((2 * sum((is_fraud AND is_flagged_fraud)::INT)::HUGEINT * 10000 + sum(is_fraud::INT)) // (2 * NULLIF(sum(is_fraud::INT), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS detection_recall_pct,
  sum((risk_tier = 'HIGH')::INT)::BIGINT AS high_risk_count,
  count(DISTINCT name_orig)::BIGINT AS unique_senders,
  CAST(CAST(sign(sum(amount)) * ((2 * abs(CAST(sum(amount) * 100 AS HUGEINT)) + count(*)) // (2 * NULLIF(count(*), 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_transaction_amount
FROM t
