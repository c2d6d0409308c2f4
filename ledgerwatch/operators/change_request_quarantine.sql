-- Change requests that affected no row: no target, unknown record, or already deleted.
SELECT * FROM (
  WITH req AS (
    SELECT DISTINCT * FROM txn_changes
  ), seq AS (
    SELECT r.*, row_number() OVER (PARTITION BY r.source_row ORDER BY r.requested_at, r.change_id) AS n,
      r.source_row IN (SELECT source_row FROM t) AS known
    FROM req r
  ), cut AS (
    SELECT source_row, min(n) AS first_delete FROM seq WHERE action = 'DELETE' AND known GROUP BY source_row
  )
  SELECT s.change_id, s.source_row, s.action,
    CASE WHEN s.source_row IS NULL THEN 'no_target'
         WHEN NOT s.known THEN 'unknown_row'
         ELSE 'already_deleted' END AS reason
  FROM seq s LEFT JOIN cut c USING (source_row)
  WHERE s.source_row IS NULL OR NOT s.known OR (c.first_delete IS NOT NULL AND s.n > c.first_delete)
)
