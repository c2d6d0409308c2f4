-- HIGH-tier rows joined with all rows their sender sent at earlier steps.
SELECT source_row, step, type, amount, name_orig, name_dest, n AS prior_txns,
  CAST(CAST((2 * CAST(total * 100 AS HUGEINT) + n) // (2 * NULLIF(n, 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS prior_avg_amount,
  prior_max_amount, CAST(step - last_step AS INTEGER) AS steps_since_last, known_receiver
FROM (
  SELECT h.*, count(p.step)::BIGINT AS n, sum(p.amount) AS total, CAST(max(p.amount) AS DECIMAL(18,2)) AS prior_max_amount,
    max(p.step) AS last_step, coalesce(bool_or(p.name_dest = h.name_dest), false) AS known_receiver
  FROM (SELECT row_number() OVER () AS k, source_row, step, type, amount, name_orig, name_dest FROM t WHERE risk_tier = 'HIGH') h
  LEFT JOIN t p ON p.name_orig = h.name_orig AND p.step < h.step
  GROUP BY ALL
)
