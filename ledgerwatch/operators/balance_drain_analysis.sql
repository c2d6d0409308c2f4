-- Per type: draining rows, rows, exact drain rate, fraudulent drains (NULL without drains).
SELECT type, balance_drain_count, total_count,
  CAST(CAST((2 * balance_drain_count::HUGEINT * 10000 + total_count) // (2 * total_count) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS drain_rate_pct,
  confirmed_fraud_drains
FROM (
  SELECT type,
    count(*) FILTER (WHERE balance_orig_before > 0 AND balance_orig_after = 0)::BIGINT AS balance_drain_count,
    count(*)::BIGINT AS total_count,
    sum(is_fraud::INT) FILTER (WHERE balance_orig_before > 0 AND balance_orig_after = 0)::BIGINT AS confirmed_fraud_drains
  FROM t GROUP BY type
)
ORDER BY drain_rate_pct DESC, type
