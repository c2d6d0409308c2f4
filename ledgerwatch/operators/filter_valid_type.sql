-- Rule 2 alone: lines whose type is exactly one of the five known types.
SELECT source_row, type FROM classified_lines WHERE type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
