-- Audit entries of setting is_flagged_fraud on every 97th source record (new image only).
SELECT source_row, 'UPDATE' AS operation, false AS old_image_present, amount, is_fraud,
  true AS is_flagged_fraud, risk_tier, TIMESTAMP '2026-05-01 00:00:00' AS changed_at, 'fraud_ops' AS changed_by
FROM t WHERE source_row % 97 = 0
