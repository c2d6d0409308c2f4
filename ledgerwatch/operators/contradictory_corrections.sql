-- Fields of a record for which update requests set two or more different values.
SELECT source_row, field, count(DISTINCT value)::BIGINT AS distinct_values, count(*)::BIGINT AS requests,
  count(DISTINCT requested_by)::BIGINT AS analysts, last(value ORDER BY requested_at, change_id) AS last_value
FROM (
  SELECT *, 'is_fraud' AS field, CAST(new_is_fraud AS VARCHAR) AS value FROM (SELECT DISTINCT * FROM txn_changes)
  UNION ALL SELECT *, 'is_flagged_fraud', CAST(new_is_flagged_fraud AS VARCHAR) FROM (SELECT DISTINCT * FROM txn_changes)
  UNION ALL SELECT *, 'amount', CAST(CAST(new_amount AS DECIMAL(18,2)) AS VARCHAR) FROM (SELECT DISTINCT * FROM txn_changes)
)
WHERE action = 'UPDATE' AND source_row IS NOT NULL AND value IS NOT NULL
GROUP BY source_row, field HAVING count(DISTINCT value) > 1
