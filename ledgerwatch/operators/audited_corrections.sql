-- One audit entry per applied change request and affected row, with the logged image.
SELECT * FROM (
  WITH req AS (
    SELECT DISTINCT * FROM txn_changes
  ), seq AS (
    SELECT r.*, row_number() OVER (PARTITION BY r.source_row ORDER BY r.requested_at, r.change_id) AS n,
      r.source_row IN (SELECT source_row FROM t) AS known
    FROM req r WHERE r.source_row IS NOT NULL
  ), cut AS (
    SELECT source_row, min(n) AS first_delete FROM seq WHERE action = 'DELETE' AND known GROUP BY source_row
  ), applied AS (
    SELECT s.* FROM seq s LEFT JOIN cut c USING (source_row)
    WHERE s.known AND (c.first_delete IS NULL OR s.n <= c.first_delete)
  ), running AS (
    SELECT change_id, source_row, action,
      last_value(CASE WHEN action = 'UPDATE' THEN new_is_fraud END IGNORE NULLS) OVER w AS r_fraud,
      last_value(CASE WHEN action = 'UPDATE' THEN new_is_flagged_fraud END IGNORE NULLS) OVER w AS r_flag,
      last_value(CASE WHEN action = 'UPDATE' THEN new_amount END IGNORE NULLS) OVER w AS r_amount
    FROM applied
    WINDOW w AS (PARTITION BY source_row ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  )
  SELECT r.change_id, r.action AS operation, t.source_row,
    CAST(coalesce(r.r_amount, t.amount) AS DECIMAL(18,2)) AS amount,
    coalesce(r.r_fraud, t.is_fraud) AS is_fraud, coalesce(r.r_flag, t.is_flagged_fraud) AS is_flagged_fraud,
    t.balance_delta, t.risk_tier
  FROM running r JOIN t USING (source_row)
)
