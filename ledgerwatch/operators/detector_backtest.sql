-- Confusion counts and exact precision/recall of the legacy flag and the risk tiers against is_fraud.
SELECT detector, tp, fp, fn, tn,
  CAST(CAST((2 * tp::HUGEINT * 10000 + (tp + fp)) // (2 * NULLIF(tp + fp, 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS precision_pct,
  CAST(CAST((2 * tp::HUGEINT * 10000 + (tp + fn)) // (2 * NULLIF(tp + fn, 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS recall_pct
FROM (
  SELECT d.detector,
    count(*) FILTER (WHERE v AND is_fraud)::BIGINT AS tp, count(*) FILTER (WHERE v AND NOT is_fraud)::BIGINT AS fp,
    count(*) FILTER (WHERE NOT v AND is_fraud)::BIGINT AS fn, count(*) FILTER (WHERE NOT v AND NOT is_fraud)::BIGINT AS tn
  FROM (
    SELECT 'flagged' AS detector, is_flagged_fraud AS v, is_fraud FROM t
    UNION ALL SELECT 'tier_high', risk_tier = 'HIGH', is_fraud FROM t
    UNION ALL SELECT 'tier_high_or_medium', risk_tier IN ('HIGH', 'MEDIUM'), is_fraud FROM t
  ) d
  GROUP BY d.detector
)
