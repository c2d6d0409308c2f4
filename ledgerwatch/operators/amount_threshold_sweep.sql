-- Precision and recall of "TRANSFER or CASH_OUT with amount > threshold" over the threshold grid.
SELECT threshold, flagged, tp,
  CAST(CAST((2 * tp::HUGEINT * 10000 + flagged) // (2 * NULLIF(flagged, 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS precision_pct,
  CAST(CAST((2 * tp::HUGEINT * 10000 + frauds) // (2 * NULLIF(frauds, 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS recall_pct
FROM (
  SELECT CAST(g.threshold AS DECIMAL(18,2)) AS threshold,
    (SELECT count(*) FROM t WHERE type IN ('TRANSFER', 'CASH_OUT') AND amount > g.threshold)::BIGINT AS flagged,
    (SELECT count(*) FROM t WHERE type IN ('TRANSFER', 'CASH_OUT') AND amount > g.threshold AND is_fraud)::BIGINT AS tp,
    (SELECT count(*) FROM t WHERE is_fraud)::BIGINT AS frauds
  FROM (VALUES (10000), (50000), (100000), (200000), (500000), (1000000)) g(threshold)
)
