-- Corrected rows whose stored tier differs from the tier of their present values.
SELECT source_row, type, amount, risk_tier AS stored_tier, current_tier
FROM (
  SELECT *, CASE
      WHEN type IN ('TRANSFER', 'CASH_OUT') AND (amount > 200000 OR coalesce(balance_orig_before > 0 AND balance_orig_after = 0, false)) THEN 'HIGH'
      WHEN amount > 100000 OR type IN ('TRANSFER', 'CASH_OUT') AND amount > 50000 THEN 'MEDIUM'
      ELSE 'LOW' END AS current_tier
  FROM {corrected_transactions}
)
WHERE risk_tier <> current_tier
