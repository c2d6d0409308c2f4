-- Per file: lines, rejects per rule, refused valid lines and loaded rows.
SELECT file_name, rows_read, rejected_amount, rejected_type, rejected_account, refused,
  rows_read - rejected_amount - rejected_type - rejected_account - refused AS loaded
FROM (
  SELECT file_name, count(*)::BIGINT AS rows_read,
    count(*) FILTER (WHERE reject_reason = 'amount')::BIGINT AS rejected_amount,
    count(*) FILTER (WHERE reject_reason = 'type')::BIGINT AS rejected_type,
    count(*) FILTER (WHERE reject_reason = 'account')::BIGINT AS rejected_account,
    count(*) FILTER (WHERE reject_reason IS NULL AND (v_step_missing OR v_label_missing OR v_name_orig_length
                                                      OR v_name_dest_length OR v_money_overflow))::BIGINT AS refused
  FROM classified_lines GROUP BY file_name
)
