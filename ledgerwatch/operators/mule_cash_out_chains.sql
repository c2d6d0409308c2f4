-- Every transfer into an account paired with each cash-out from it 0 to 2 steps later.
SELECT a.source_row AS transfer_source_row, b.source_row AS cash_out_source_row, a.name_dest AS mule_account,
  a.amount AS transfer_amount, b.amount AS cash_out_amount, CAST(b.step - a.step AS INTEGER) AS step_gap,
  (a.is_fraud AND b.is_fraud) AS both_fraud
FROM t a JOIN t b ON b.name_orig = a.name_dest AND b.step - a.step BETWEEN 0 AND 2
WHERE a.type = 'TRANSFER' AND b.type = 'CASH_OUT'
