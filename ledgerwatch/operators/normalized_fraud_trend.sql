-- Daily fraud rescaled to the volume axis: fraud * peak volume / peak fraud (NULL if no fraud).
SELECT simulated_day, daily_volume, daily_fraud,
  CASE WHEN max(daily_fraud) OVER () <> 0
       THEN daily_fraud::DOUBLE * (max(daily_volume) OVER ())::DOUBLE / (max(daily_fraud) OVER ())::DOUBLE END AS normalized_fraud
FROM (
  SELECT CAST(step // 24 + 1 AS INTEGER) AS simulated_day, CAST(sum(amount) AS DECIMAL(28,2)) AS daily_volume,
    sum(is_fraud::INT)::BIGINT AS daily_fraud
  FROM t GROUP BY 1
)
ORDER BY simulated_day
