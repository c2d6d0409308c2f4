-- Rows and fraud rows of the table after loading the whole extract into an empty table.
SELECT count(*)::BIGINT AS row_count, sum(is_fraud::INT)::BIGINT AS fraud_count FROM t
