-- Accounts within three directed TRANSFER/CASH_OUT hops of a fraud sender, with the shortest distance.
SELECT * FROM (
  WITH e AS (SELECT DISTINCT name_orig AS s, name_dest AS d FROM t WHERE type IN ('TRANSFER', 'CASH_OUT')),
  h0 AS (SELECT DISTINCT name_orig AS a FROM t WHERE is_fraud),
  h1 AS (SELECT DISTINCT e.d AS a FROM h0 JOIN e ON e.s = h0.a),
  h2 AS (SELECT DISTINCT e.d AS a FROM h1 JOIN e ON e.s = h1.a),
  h3 AS (SELECT DISTINCT e.d AS a FROM h2 JOIN e ON e.s = h2.a)
  SELECT a AS account_id, CAST(min(h) AS INTEGER) AS hops FROM (
    SELECT a, 0 AS h FROM h0 UNION ALL SELECT a, 1 FROM h1 UNION ALL SELECT a, 2 FROM h2 UNION ALL SELECT a, 3 FROM h3
  ) GROUP BY a
)
