-- Rows each published KPI view returns.
SELECT 'vw_executive_summary' AS view_name, 1::BIGINT AS row_count
UNION ALL SELECT 'vw_fraud_by_type', count(DISTINCT type) FROM t
UNION ALL SELECT 'vw_volume_trend', count(DISTINCT step // 24) FROM t
UNION ALL SELECT 'vw_suspicious_accounts', least(20, count(DISTINCT name_orig) FILTER (WHERE is_fraud)) FROM t
UNION ALL SELECT 'vw_risk_distribution', count(DISTINCT risk_tier) FROM t
UNION ALL SELECT 'vw_balance_drain_analysis', count(DISTINCT type) FROM t
