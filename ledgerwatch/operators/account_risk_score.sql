-- Score of the busiest sender (most rows, ties to the smallest name), as the single-account score.
SELECT s.* FROM (
  SELECT name_orig FROM t GROUP BY name_orig ORDER BY count(*) DESC, name_orig LIMIT 1
) top
JOIN (
  SELECT account_id, CAST(least(points, 100) AS INTEGER) AS risk_score,
    CASE WHEN points >= 70 THEN 'HIGH' WHEN points >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    total_txns, fraud_txns,
    CAST(CAST(sign(total_amount) * ((2 * abs(CAST(total_amount * 100 AS HUGEINT)) + total_txns) // (2 * total_txns)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_amount,
    max_amount, has_balance_drain
  FROM (
    SELECT *,
      (CASE WHEN fraud_txns > 0 THEN 50 ELSE 0 END
       + CASE WHEN has_balance_drain THEN 30 ELSE 0 END
       + CASE WHEN total_amount > 200000 * total_txns THEN 15 WHEN total_amount > 50000 * total_txns THEN 5 ELSE 0 END
       + CASE WHEN total_txns < 3 THEN 10 ELSE 0 END) AS points
    FROM (
      SELECT name_orig AS account_id, count(*)::BIGINT AS total_txns, sum(is_fraud::INT)::BIGINT AS fraud_txns,
        sum(amount) AS total_amount, CAST(max(amount) AS DECIMAL(18,2)) AS max_amount,
        bool_or(balance_orig_before > 0 AND balance_orig_after = 0) AS has_balance_drain
      FROM t GROUP BY name_orig
    )
  )
) s ON s.account_id = top.name_orig
