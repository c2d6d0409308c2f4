-- Rule 3 alone: lines naming both accounts, names unchanged.
SELECT source_row, nameOrig, nameDest FROM classified_lines WHERE nameOrig IS NOT NULL AND nameDest IS NOT NULL
