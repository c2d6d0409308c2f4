-- Per feed: delay from a file's window end to its first delivery, and redeliveries.
SELECT feed_id, count(*)::BIGINT AS files, count(*) FILTER (n > 1)::BIGINT AS redelivered_files,
  sum(n - 1)::BIGINT AS redeliveries, min(lag) AS min_lag_seconds, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds
FROM (
  SELECT feed_id, count(*) OVER (PARTITION BY feed_id, file_name) AS n,
    row_number() OVER (PARTITION BY feed_id, file_name ORDER BY delivered_at, last_step DESC) AS turn,
    (epoch_us(delivered_at) - epoch_us(TIMESTAMP '2026-03-01 00:00:00' + to_hours(last_step + 1))) / 1e6 AS lag
  FROM txn_files)
WHERE turn = 1 GROUP BY feed_id
