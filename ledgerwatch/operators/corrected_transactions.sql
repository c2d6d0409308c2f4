-- The table after applying change requests in (requested_at, change_id) order.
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
    SELECT s.*, c.first_delete FROM seq s LEFT JOIN cut c USING (source_row)
    WHERE s.known AND (c.first_delete IS NULL OR s.n <= c.first_delete)
  ), final AS (
    SELECT source_row,
      last(new_is_fraud ORDER BY n) FILTER (WHERE action = 'UPDATE' AND new_is_fraud IS NOT NULL) AS f_fraud,
      last(new_is_flagged_fraud ORDER BY n) FILTER (WHERE action = 'UPDATE' AND new_is_flagged_fraud IS NOT NULL) AS f_flag,
      last(new_amount ORDER BY n) FILTER (WHERE action = 'UPDATE' AND new_amount IS NOT NULL) AS f_amount,
      bool_or(action = 'DELETE') AS deleted
    FROM applied GROUP BY source_row
  )
  SELECT t.source_row, t.step, t.type, CAST(coalesce(f.f_amount, t.amount) AS DECIMAL(18,2)) AS amount, t.name_orig,
    t.balance_orig_before, t.balance_orig_after, t.name_dest, t.balance_dest_before, t.balance_dest_after,
    coalesce(f.f_fraud, t.is_fraud) AS is_fraud, coalesce(f.f_flag, t.is_flagged_fraud) AS is_flagged_fraud,
    t.balance_delta, t.risk_tier
  FROM t LEFT JOIN final f USING (source_row)
  WHERE NOT coalesce(f.deleted, false)
)
