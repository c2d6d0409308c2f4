-- The laid-out table holds exactly the loaded transactions.
SELECT source_row, step, type, amount, name_orig, balance_orig_before, balance_orig_after, name_dest,
  balance_dest_before, balance_dest_after, is_fraud, is_flagged_fraud, balance_delta, risk_tier
FROM t
