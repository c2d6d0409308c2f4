-- Per type: rows, fraud rows and volume before and after applying the change requests.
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
  ), final AS (
    SELECT source_row,
      last(new_is_fraud ORDER BY n) FILTER (WHERE action = 'UPDATE' AND new_is_fraud IS NOT NULL) AS f_fraud,
      last(new_amount ORDER BY n) FILTER (WHERE action = 'UPDATE' AND new_amount IS NOT NULL) AS f_amount,
      bool_or(action = 'DELETE') AS deleted
    FROM applied GROUP BY source_row
  ), c AS (
    SELECT t.type, coalesce(f.f_amount, t.amount) AS amount, coalesce(f.f_fraud, t.is_fraud) AS is_fraud
    FROM t LEFT JOIN final f USING (source_row) WHERE NOT coalesce(f.deleted, false)
  ), b AS (
    SELECT type, count(*) AS cnt, sum(is_fraud::INT) AS fr, sum(amount) AS vol FROM t GROUP BY type
  ), a AS (
    SELECT type, count(*) AS cnt, sum(is_fraud::INT) AS fr, sum(amount) AS vol FROM c GROUP BY type
  )
  SELECT b.type, b.cnt::BIGINT AS count_before, coalesce(a.cnt, 0)::BIGINT AS count_after,
    coalesce(b.fr, 0)::BIGINT AS fraud_before, coalesce(a.fr, 0)::BIGINT AS fraud_after,
    CAST(b.vol AS DECIMAL(28,2)) AS volume_before, CAST(coalesce(a.vol, 0) AS DECIMAL(28,2)) AS volume_after
  FROM b LEFT JOIN a USING (type)
)
