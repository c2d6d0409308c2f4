-- Valid lines where the origin balance goes from above zero to exactly zero (three-valued).
SELECT source_row, (balance_orig_before > 0 AND balance_orig_after = 0) AS drained FROM canonical_lines
