-- One row per valid line and broken table constraint.
SELECT source_row, violation FROM (
  SELECT source_row, 'step_missing' AS violation FROM classified_lines WHERE reject_reason IS NULL AND v_step_missing
  UNION ALL SELECT source_row, 'label_missing' FROM classified_lines WHERE reject_reason IS NULL AND v_label_missing
  UNION ALL SELECT source_row, 'name_orig_length' FROM classified_lines WHERE reject_reason IS NULL AND v_name_orig_length
  UNION ALL SELECT source_row, 'name_dest_length' FROM classified_lines WHERE reject_reason IS NULL AND v_name_dest_length
  UNION ALL SELECT source_row, 'money_overflow' FROM classified_lines WHERE reject_reason IS NULL AND v_money_overflow
)
