-- Per non-NULL tier: rows, volume, fraud and exact share of tiered rows.
SELECT risk_tier, count, total_volume, fraud_in_tier,
  CAST(CAST((2 * count::HUGEINT * 10000 + all_rows) // (2 * all_rows) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS pct_of_total
FROM (
  SELECT risk_tier, count(*)::BIGINT AS count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_volume,
    sum(is_fraud::INT)::BIGINT AS fraud_in_tier, sum(count(*)) OVER () AS all_rows
  FROM t WHERE risk_tier IS NOT NULL GROUP BY risk_tier
)
ORDER BY CASE risk_tier WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END, risk_tier
