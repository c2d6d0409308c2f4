-- Fraud label and detector flag of every line as booleans.
SELECT source_row, isFraud <> 0 AS is_fraud, isFlaggedFraud <> 0 AS is_flagged_fraud FROM classified_lines
