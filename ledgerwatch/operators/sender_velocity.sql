-- Per sender and active step: rows and volume sent in that step and the 23 before it.
SELECT account_id, step,
  CAST(sum(rows) OVER w AS BIGINT) AS rows_window,
  CAST(sum(volume) OVER w AS DECIMAL(28,2)) AS volume_window
FROM (SELECT name_orig AS account_id, step, count(*) AS rows, sum(amount) AS volume FROM t GROUP BY 1, 2)
WINDOW w AS (PARTITION BY account_id ORDER BY step RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)
