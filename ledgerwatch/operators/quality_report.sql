-- One row: lines read, rejects per rule, total and exact reject percentage.
SELECT rows_read, rejected_amount, rejected_type, rejected_account,
  rejected_amount + rejected_type + rejected_account AS rejected_total,
  CAST(CAST((2 * (rejected_amount + rejected_type + rejected_account)::HUGEINT * 10000 + rows_read) // (2 * NULLIF(rows_read, 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS reject_pct
FROM (
  SELECT count(*)::BIGINT AS rows_read,
    count(*) FILTER (WHERE reject_reason = 'amount')::BIGINT AS rejected_amount,
    count(*) FILTER (WHERE reject_reason = 'type')::BIGINT AS rejected_type,
    count(*) FILTER (WHERE reject_reason = 'account')::BIGINT AS rejected_account
  FROM classified_lines
)
