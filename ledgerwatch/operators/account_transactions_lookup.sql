-- Every row the busiest sender (most rows, ties to the smallest name) sent.
SELECT source_row, step, type, amount, name_orig, balance_orig_before, balance_orig_after, name_dest,
  balance_dest_before, balance_dest_after, is_fraud, is_flagged_fraud, balance_delta, risk_tier
FROM t
WHERE name_orig = (SELECT name_orig FROM t GROUP BY name_orig ORDER BY count(*) DESC, name_orig LIMIT 1)
