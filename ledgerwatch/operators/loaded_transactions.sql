-- DuckDB cross-check SQL for the load: shared common table expressions.
-- raw_fields: extract text with missing-value tokens turned into NULL.
-- classified_lines: typed fields, first failed quality rule, schema refusals.
-- t: the transactions a load accepts (table columns without id and load time).
raw_fields AS (
  SELECT source_row, file_name,
    CASE WHEN step IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE step END AS step,
    CASE WHEN type IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE type END AS type,
    CASE WHEN amount IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE amount END AS amount,
    CASE WHEN nameOrig IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE nameOrig END AS nameOrig,
    CASE WHEN oldbalanceOrg IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE oldbalanceOrg END AS oldbalanceOrg,
    CASE WHEN newbalanceOrig IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE newbalanceOrig END AS newbalanceOrig,
    CASE WHEN nameDest IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE nameDest END AS nameDest,
    CASE WHEN oldbalanceDest IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE oldbalanceDest END AS oldbalanceDest,
    CASE WHEN newbalanceDest IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE newbalanceDest END AS newbalanceDest,
    CASE WHEN isFraud IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE isFraud END AS isFraud,
    CASE WHEN isFlaggedFraud IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE isFlaggedFraud END AS isFlaggedFraud
  FROM txn_raw
),
typed_fields AS (
  SELECT source_row, file_name, type, nameOrig, nameDest,
    CASE WHEN regexp_full_match(step, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(step) AS INTEGER) END AS step,
    CASE WHEN regexp_full_match(isFraud, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(isFraud) AS INTEGER) END AS isFraud,
    CASE WHEN regexp_full_match(isFlaggedFraud, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(isFlaggedFraud) AS INTEGER) END AS isFlaggedFraud,
    regexp_full_match(amount, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *') AS amount_ok,
    regexp_full_match(oldbalanceOrg, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *') AS ob_ok,
    regexp_full_match(newbalanceOrig, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *') AS nb_ok,
    regexp_full_match(oldbalanceDest, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *') AS od_ok,
    regexp_full_match(newbalanceDest, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *') AS nd_ok,
    TRY_CAST(trim(amount) AS DECIMAL(38,2)) AS amount_c,
    TRY_CAST(trim(oldbalanceOrg) AS DECIMAL(38,2)) AS ob_c,
    TRY_CAST(trim(newbalanceOrig) AS DECIMAL(38,2)) AS nb_c,
    TRY_CAST(trim(oldbalanceDest) AS DECIMAL(38,2)) AS od_c,
    TRY_CAST(trim(newbalanceDest) AS DECIMAL(38,2)) AS nd_c
  FROM raw_fields
),
classified_lines AS (
  SELECT source_row, file_name, step, type, nameOrig, nameDest, isFraud, isFlaggedFraud,
    CASE WHEN amount_ok THEN amount_c END AS amount_wide,
    CASE WHEN amount_ok AND abs(amount_c) < 1e16 THEN CAST(amount_c AS DECIMAL(18,2)) END AS amount,
    CASE WHEN ob_ok AND abs(ob_c) < 1e16 THEN CAST(ob_c AS DECIMAL(18,2)) END AS oldbalanceOrg,
    CASE WHEN nb_ok AND abs(nb_c) < 1e16 THEN CAST(nb_c AS DECIMAL(18,2)) END AS newbalanceOrig,
    CASE WHEN od_ok AND abs(od_c) < 1e16 THEN CAST(od_c AS DECIMAL(18,2)) END AS oldbalanceDest,
    CASE WHEN nd_ok AND abs(nd_c) < 1e16 THEN CAST(nd_c AS DECIMAL(18,2)) END AS newbalanceDest,
    CASE
      WHEN NOT coalesce(amount_ok AND amount_c > 0, false) THEN 'amount'
      WHEN type IS NULL OR type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER') THEN 'type'
      WHEN nameOrig IS NULL OR nameDest IS NULL THEN 'account'
    END AS reject_reason,
    step IS NULL AS v_step_missing,
    (isFraud IS NULL OR isFlaggedFraud IS NULL) AS v_label_missing,
    coalesce(length(nameOrig) > 50, false) AS v_name_orig_length,
    coalesce(length(nameDest) > 50, false) AS v_name_dest_length,
    (coalesce(amount_ok AND (amount_c IS NULL OR abs(amount_c) >= 1e16), false)
     OR coalesce(ob_ok AND (ob_c IS NULL OR abs(ob_c) >= 1e16), false)
     OR coalesce(nb_ok AND (nb_c IS NULL OR abs(nb_c) >= 1e16), false)
     OR coalesce(od_ok AND (od_c IS NULL OR abs(od_c) >= 1e16), false)
     OR coalesce(nd_ok AND (nd_c IS NULL OR abs(nd_c) >= 1e16), false)) AS v_money_overflow
  FROM typed_fields
),
canonical_lines AS (
  SELECT source_row, file_name, step, type, amount,
    nameOrig AS name_orig, oldbalanceOrg AS balance_orig_before, newbalanceOrig AS balance_orig_after,
    nameDest AS name_dest, oldbalanceDest AS balance_dest_before, newbalanceDest AS balance_dest_after,
    isFraud <> 0 AS is_fraud, isFlaggedFraud <> 0 AS is_flagged_fraud,
    TRY_CAST(oldbalanceOrg - newbalanceOrig AS DECIMAL(18,2)) AS balance_delta,
    CASE
      WHEN type IN ('TRANSFER', 'CASH_OUT') AND amount_wide > 200000 THEN 'HIGH'
      WHEN type IN ('TRANSFER', 'CASH_OUT') AND coalesce(oldbalanceOrg > 0 AND newbalanceOrig = 0, false) THEN 'HIGH'
      WHEN type IN ('TRANSFER', 'CASH_OUT') AND amount_wide > 50000 THEN 'MEDIUM'
      WHEN amount_wide > 100000 THEN 'MEDIUM'
      ELSE 'LOW'
    END AS risk_tier,
    (v_step_missing OR v_label_missing OR v_name_orig_length OR v_name_dest_length OR v_money_overflow) AS refused
  FROM classified_lines
  WHERE reject_reason IS NULL
),
t AS (
  SELECT source_row, step, type, amount, name_orig, balance_orig_before, balance_orig_after,
    name_dest, balance_dest_before, balance_dest_after, is_fraud, is_flagged_fraud,
    balance_delta, risk_tier
  FROM canonical_lines
  WHERE NOT refused
)
