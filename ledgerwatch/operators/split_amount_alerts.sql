-- Senders and days with several transfers or cash-outs of up to 200000 that sum to more.
SELECT name_orig AS account_id, CAST(step // 24 + 1 AS INTEGER) AS simulated_day, count(*)::BIGINT AS parts,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, max(amount) AS largest_part,
  count(DISTINCT name_dest)::BIGINT AS receivers, sum(is_fraud::INT)::BIGINT AS fraud_parts
FROM {dedup_source_rows}
WHERE type IN ('TRANSFER', 'CASH_OUT') AND amount <= 200000
GROUP BY 1, 2 HAVING count(*) > 1 AND sum(amount) > 200000
