-- Headline cards: comma-grouped counts, '$' volume rounded half to even, 4-decimal fraud rate with '%'.
SELECT * FROM (
  WITH s AS (
    SELECT count(*) AS n, sum(amount) AS vol, sum(is_fraud::INT) AS fr,
      sum((risk_tier = 'HIGH')::INT) AS high FROM t
  )
  SELECT 'transactions' AS card, format('{:,}', n) AS value FROM s
  UNION ALL SELECT 'volume', '$' || format('{:,}', CAST(round_even(vol, 0) AS HUGEINT)) FROM s
  UNION ALL SELECT 'fraud_rate',
    CAST(CAST(CAST((2 * fr::HUGEINT * 1000000 + n) // (2 * NULLIF(n, 0)) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(8,4)) AS VARCHAR) || '%' FROM s
  UNION ALL SELECT 'high_risk', format('{:,}', high) FROM s
)
