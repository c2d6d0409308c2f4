-- One row per accepted source record, with the number of accepted copies.
SELECT source_row, any_value(step) AS step, any_value(type) AS type, any_value(amount) AS amount,
  any_value(name_orig) AS name_orig, any_value(name_dest) AS name_dest, any_value(is_fraud) AS is_fraud,
  any_value(is_flagged_fraud) AS is_flagged_fraud, any_value(risk_tier) AS risk_tier,
  count(*)::BIGINT AS copies_received
FROM t GROUP BY source_row
