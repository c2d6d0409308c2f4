-- Senders silent for 168 or more steps whose first step back has a draining TRANSFER or CASH_OUT.
SELECT account_id, step, gap_steps, rows_at_step FROM (
  SELECT account_id, step, CAST(step - lag(step) OVER (PARTITION BY account_id ORDER BY step) AS INTEGER) AS gap_steps,
    rows_at_step, drained
  FROM (
    SELECT name_orig AS account_id, step, count(*)::BIGINT AS rows_at_step,
      bool_or(coalesce(type IN ('TRANSFER', 'CASH_OUT') AND balance_orig_before > 0 AND balance_orig_after = 0, false)) AS drained
    FROM t GROUP BY 1, 2
  )
) WHERE gap_steps >= 168 AND drained
