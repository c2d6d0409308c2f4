-- One score per distinct non-NULL requested account; unknown accounts score (10, LOW, 0, NULLs).
SELECT r.account_id,
  CAST(least(points, 100) AS INTEGER) AS risk_score,
  CASE WHEN points >= 70 THEN 'HIGH' WHEN points >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
  coalesce(total_txns, 0)::BIGINT AS total_txns, fraud_txns,
  CAST(CAST(sign(total_amount) * ((2 * abs(CAST(total_amount * 100 AS HUGEINT)) + total_txns) // (2 * NULLIF(total_txns, 0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_amount,
  max_amount, has_balance_drain
FROM (
  SELECT r.account_id, m.total_txns, m.fraud_txns, m.total_amount, m.max_amount, m.has_balance_drain,
    (CASE WHEN m.fraud_txns > 0 THEN 50 ELSE 0 END
     + CASE WHEN m.has_balance_drain THEN 30 ELSE 0 END
     + CASE WHEN m.total_amount > 200000 * m.total_txns THEN 15 WHEN m.total_amount > 50000 * m.total_txns THEN 5 ELSE 0 END
     + CASE WHEN coalesce(m.total_txns, 0) < 3 THEN 10 ELSE 0 END) AS points
  FROM (SELECT DISTINCT account_id FROM score_requests WHERE account_id IS NOT NULL) r
  LEFT JOIN (
    SELECT name_orig, count(*)::BIGINT AS total_txns, sum(is_fraud::INT)::BIGINT AS fraud_txns,
      sum(amount) AS total_amount, CAST(max(amount) AS DECIMAL(18,2)) AS max_amount,
      bool_or(balance_orig_before > 0 AND balance_orig_after = 0) AS has_balance_drain
    FROM t GROUP BY name_orig
  ) m ON m.name_orig = r.account_id
) r
