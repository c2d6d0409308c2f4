-- Origin balance before minus after, per valid line.
SELECT source_row, balance_delta FROM canonical_lines
