-- Source records delivered on two or more lines.
SELECT source_row, min(file_name) AS file_name, count(*)::BIGINT AS copies
FROM txn_raw GROUP BY source_row HAVING count(*) >= 2
