-- Scored senders per risk level and exact share of all scored senders.
SELECT risk_level, accounts,
  CAST(CAST((2 * accounts::HUGEINT * 10000 + all_accounts) // (2 * all_accounts) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS pct_of_accounts
FROM (
  SELECT risk_level, count(*)::BIGINT AS accounts, sum(count(*)) OVER () AS all_accounts
  FROM (
    SELECT CASE WHEN points >= 70 THEN 'HIGH' WHEN points >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
    FROM (
      SELECT (CASE WHEN sum(is_fraud::INT) > 0 THEN 50 ELSE 0 END
        + CASE WHEN bool_or(balance_orig_before > 0 AND balance_orig_after = 0) THEN 30 ELSE 0 END
        + CASE WHEN sum(amount) > 200000 * count(*) THEN 15 WHEN sum(amount) > 50000 * count(*) THEN 5 ELSE 0 END
        + CASE WHEN count(*) < 3 THEN 10 ELSE 0 END) AS points
      FROM t GROUP BY name_orig
    )
  ) GROUP BY risk_level
)
ORDER BY CASE risk_level WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END
