-- First refresh of an empty snapshot store at 2026-05-01: every KPI stored with its row count.
SELECT kpi_name, TIMESTAMP '2026-05-01 00:00:00' AS computed_at, row_count FROM (
  SELECT 'executive_summary' AS kpi_name, 1::BIGINT AS row_count
  UNION ALL SELECT 'fraud_by_type', count(DISTINCT type) FROM t
  UNION ALL SELECT 'volume_trend', count(DISTINCT step // 24) FROM t
  UNION ALL SELECT 'suspicious_accounts', least(20, count(DISTINCT name_orig) FILTER (WHERE is_fraud)) FROM t
  UNION ALL SELECT 'risk_distribution', count(DISTINCT risk_tier) FROM t
  UNION ALL SELECT 'balance_drain_analysis', count(DISTINCT type) FROM t
)
