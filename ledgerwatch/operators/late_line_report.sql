-- Per file: lines, lines before and after the file's step window, and the largest lateness.
SELECT l.file_name, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE l.step < w.first_step)::BIGINT AS late_lines,
  count(*) FILTER (WHERE l.step > w.last_step)::BIGINT AS early_lines,
  CAST(max(w.first_step - l.step) FILTER (WHERE l.step < w.first_step) AS INTEGER) AS max_steps_late
FROM classified_lines l
LEFT JOIN (SELECT file_name, min(first_step) AS first_step, max(last_step) AS last_step FROM txn_files GROUP BY file_name) w
  ON w.file_name = l.file_name
GROUP BY l.file_name
