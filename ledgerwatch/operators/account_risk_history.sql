-- Senders' days with another risk level than on their day before, each scored over all rows up to that day.
SELECT account_id, simulated_day, previous_level, risk_level, risk_score, total_txns
FROM (
  SELECT *, lag(risk_level) OVER (PARTITION BY account_id ORDER BY simulated_day) AS previous_level
  FROM (
    SELECT account_id, simulated_day, total_txns, CAST(least(points, 100) AS INTEGER) AS risk_score,
      CASE WHEN points >= 70 THEN 'HIGH' WHEN points >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
    FROM (
      SELECT d.account_id, d.simulated_day, count(*)::BIGINT AS total_txns,
        CASE WHEN bool_or(is_fraud) THEN 50 ELSE 0 END
        + CASE WHEN bool_or(balance_orig_before > 0 AND balance_orig_after = 0) THEN 30 ELSE 0 END
        + CASE WHEN sum(amount) > 200000 * count(*) THEN 15 WHEN sum(amount) > 50000 * count(*) THEN 5 ELSE 0 END
        + CASE WHEN count(*) < 3 THEN 10 ELSE 0 END AS points
      FROM (SELECT DISTINCT name_orig AS account_id, CAST(step // 24 + 1 AS INTEGER) AS simulated_day FROM t) d
      JOIN t ON t.name_orig = d.account_id AND t.step // 24 + 1 <= d.simulated_day
      GROUP BY d.account_id, d.simulated_day
    )
  )
)
WHERE previous_level IS DISTINCT FROM risk_level
