-- Per receiver: rows, amount and fraud received, distinct senders, first and last step.
SELECT name_dest AS account_id, count(*)::BIGINT AS received_count,
  CAST(sum(amount) AS DECIMAL(28,2)) AS received_volume, sum(is_fraud::INT)::BIGINT AS fraud_received,
  count(DISTINCT name_orig)::BIGINT AS distinct_senders,
  CAST(min(step) AS INTEGER) AS first_step, CAST(max(step) AS INTEGER) AS last_step
FROM t GROUP BY name_dest
