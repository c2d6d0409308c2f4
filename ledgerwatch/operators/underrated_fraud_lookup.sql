-- Fraud that the tier rules miss.
SELECT source_row, step, type, amount, name_orig, balance_orig_before, balance_orig_after, name_dest,
  balance_dest_before, balance_dest_after, is_fraud, is_flagged_fraud, balance_delta, risk_tier
FROM t
WHERE is_fraud AND risk_tier <> 'HIGH'
