-- Every line with its first failed quality rule (NULL when valid).
SELECT source_row, file_name, reject_reason FROM classified_lines
