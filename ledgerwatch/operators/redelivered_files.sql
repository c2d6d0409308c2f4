-- Extract files listed more than once in the landing manifest.
SELECT file_name, count(*)::BIGINT AS deliveries, min(delivered_at) AS first_delivered_at,
  max(delivered_at) AS last_delivered_at
FROM txn_files GROUP BY file_name HAVING count(*) >= 2
