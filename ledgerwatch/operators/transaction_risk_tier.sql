-- Risk tier of each valid line.
SELECT source_row, risk_tier FROM canonical_lines
