-- Rows, fraud rows and volume per (type, tier) cell.
SELECT type, risk_tier, count(*)::BIGINT AS total_count, sum(is_fraud::INT)::BIGINT AS fraud_count,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume
FROM t GROUP BY type, risk_tier ORDER BY type, risk_tier
