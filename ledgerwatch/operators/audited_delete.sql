-- Audit entries of deleting every 101st source record (old image only).
SELECT source_row, 'DELETE' AS operation, false AS new_image_present, amount, is_fraud,
  is_flagged_fraud, risk_tier, TIMESTAMP '2026-05-01 00:00:00' AS changed_at, 'fraud_ops' AS changed_by
FROM t WHERE source_row % 101 = 0
