-- Rule 1 alone: lines with a present amount above zero.
SELECT source_row, amount FROM classified_lines WHERE coalesce(amount_wide > 0, false)
