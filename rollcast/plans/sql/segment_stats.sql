-- Per report: sum, max, min and mean of past due, balance, charge-off, original amount and tenure, and the
-- account count, in nine overlapping account segments; days since the last payment on active accounts.
WITH rep AS (SELECT report_id, CAST(created_at AS DATE) AS report_date, json_extract(report, '$.INProfileResponse.CAIS_Account.CAIS_Account_DETAILS') AS node FROM bureau_reports WHERE json_valid(report)),
rep2 AS (SELECT report_id, report_date, CASE WHEN json_type(node) = 'ARRAY' THEN node WHEN json_type(node) = 'OBJECT' THEN json_array(node) END AS items FROM rep),
r3 AS (SELECT report_id, report_date, items, unnest(range(1, CAST(coalesce(json_array_length(items), 0) AS BIGINT) + 1)) AS tl_pos FROM rep2),
tl AS (SELECT report_id, CAST(tl_pos AS INTEGER) AS tl_pos, report_date, json_extract(items, '$[' || (tl_pos - 1) || ']') AS it FROM r3),
tlp AS (SELECT report_id, tl_pos, json_extract_string(it, '$.Account_Type') AS account_type, json_extract_string(it, '$.Account_Status') AS account_status,
   TRY_CAST(nullif(trim(json_extract_string(it, '$.Amount_Past_Due')), '') AS DOUBLE) AS amount_past_due,
   TRY_CAST(nullif(trim(json_extract_string(it, '$.Current_Balance')), '') AS DOUBLE) AS current_balance,
   TRY_CAST(nullif(trim(json_extract_string(it, '$.Highest_Credit_or_Original_Loan_Amount')), '') AS DOUBLE) AS original_amount,
   CAST(try_strptime(trim(json_extract_string(it, '$.Open_Date')), '%Y%m%d') AS DATE) AS open_date,
   CAST(try_strptime(trim(json_extract_string(it, '$.Date_Closed')), '%Y%m%d') AS DATE) AS closed_date,
   report_date, json_extract(it, '$.CAIS_Account_History') AS hnode,
   TRY_CAST(nullif(trim(json_extract_string(it, '$.Original_Charge_Off_Amount')), '') AS DOUBLE) AS charge_off_amount,
   TRY_CAST(nullif(trim(json_extract_string(it, '$.Repayment_Tenure')), '') AS DOUBLE) AS tenure,
   CAST(try_strptime(trim(json_extract_string(it, '$.Date_of_Last_Payment')), '%Y%m%d') AS DATE) AS last_payment_date FROM tl),
t AS (SELECT *, coalesce(account_type IN ('01', '02', '06', '53'), false) AS sec FROM tlp)
SELECT report_id,
  sum(amount_past_due) FILTER (WHERE true) AS all_amount_past_due_sum,
  max(amount_past_due) FILTER (WHERE true) AS all_amount_past_due_max,
  min(amount_past_due) FILTER (WHERE true) AS all_amount_past_due_min,
  avg(amount_past_due) FILTER (WHERE true) AS all_amount_past_due_avg,
  sum(current_balance) FILTER (WHERE true) AS all_current_balance_sum,
  max(current_balance) FILTER (WHERE true) AS all_current_balance_max,
  min(current_balance) FILTER (WHERE true) AS all_current_balance_min,
  avg(current_balance) FILTER (WHERE true) AS all_current_balance_avg,
  sum(charge_off_amount) FILTER (WHERE true) AS all_charge_off_amount_sum,
  max(charge_off_amount) FILTER (WHERE true) AS all_charge_off_amount_max,
  min(charge_off_amount) FILTER (WHERE true) AS all_charge_off_amount_min,
  avg(charge_off_amount) FILTER (WHERE true) AS all_charge_off_amount_avg,
  sum(original_amount) FILTER (WHERE true) AS all_original_amount_sum,
  max(original_amount) FILTER (WHERE true) AS all_original_amount_max,
  min(original_amount) FILTER (WHERE true) AS all_original_amount_min,
  avg(original_amount) FILTER (WHERE true) AS all_original_amount_avg,
  sum(tenure) FILTER (WHERE true) AS all_tenure_sum,
  max(tenure) FILTER (WHERE true) AS all_tenure_max,
  min(tenure) FILTER (WHERE true) AS all_tenure_min,
  avg(tenure) FILTER (WHERE true) AS all_tenure_avg,
  CASE WHEN count(*) FILTER (WHERE true) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE true) AS BIGINT) END AS all_accounts,
  sum(amount_past_due) FILTER (WHERE closed_date IS NULL) AS active_amount_past_due_sum,
  max(amount_past_due) FILTER (WHERE closed_date IS NULL) AS active_amount_past_due_max,
  min(amount_past_due) FILTER (WHERE closed_date IS NULL) AS active_amount_past_due_min,
  avg(amount_past_due) FILTER (WHERE closed_date IS NULL) AS active_amount_past_due_avg,
  sum(current_balance) FILTER (WHERE closed_date IS NULL) AS active_current_balance_sum,
  max(current_balance) FILTER (WHERE closed_date IS NULL) AS active_current_balance_max,
  min(current_balance) FILTER (WHERE closed_date IS NULL) AS active_current_balance_min,
  avg(current_balance) FILTER (WHERE closed_date IS NULL) AS active_current_balance_avg,
  sum(charge_off_amount) FILTER (WHERE closed_date IS NULL) AS active_charge_off_amount_sum,
  max(charge_off_amount) FILTER (WHERE closed_date IS NULL) AS active_charge_off_amount_max,
  min(charge_off_amount) FILTER (WHERE closed_date IS NULL) AS active_charge_off_amount_min,
  avg(charge_off_amount) FILTER (WHERE closed_date IS NULL) AS active_charge_off_amount_avg,
  sum(original_amount) FILTER (WHERE closed_date IS NULL) AS active_original_amount_sum,
  max(original_amount) FILTER (WHERE closed_date IS NULL) AS active_original_amount_max,
  min(original_amount) FILTER (WHERE closed_date IS NULL) AS active_original_amount_min,
  avg(original_amount) FILTER (WHERE closed_date IS NULL) AS active_original_amount_avg,
  sum(tenure) FILTER (WHERE closed_date IS NULL) AS active_tenure_sum,
  max(tenure) FILTER (WHERE closed_date IS NULL) AS active_tenure_max,
  min(tenure) FILTER (WHERE closed_date IS NULL) AS active_tenure_min,
  avg(tenure) FILTER (WHERE closed_date IS NULL) AS active_tenure_avg,
  CASE WHEN count(*) FILTER (WHERE closed_date IS NULL) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE closed_date IS NULL) AS BIGINT) END AS active_accounts,
  sum(amount_past_due) FILTER (WHERE closed_date IS NOT NULL) AS closed_amount_past_due_sum,
  max(amount_past_due) FILTER (WHERE closed_date IS NOT NULL) AS closed_amount_past_due_max,
  min(amount_past_due) FILTER (WHERE closed_date IS NOT NULL) AS closed_amount_past_due_min,
  avg(amount_past_due) FILTER (WHERE closed_date IS NOT NULL) AS closed_amount_past_due_avg,
  sum(current_balance) FILTER (WHERE closed_date IS NOT NULL) AS closed_current_balance_sum,
  max(current_balance) FILTER (WHERE closed_date IS NOT NULL) AS closed_current_balance_max,
  min(current_balance) FILTER (WHERE closed_date IS NOT NULL) AS closed_current_balance_min,
  avg(current_balance) FILTER (WHERE closed_date IS NOT NULL) AS closed_current_balance_avg,
  sum(charge_off_amount) FILTER (WHERE closed_date IS NOT NULL) AS closed_charge_off_amount_sum,
  max(charge_off_amount) FILTER (WHERE closed_date IS NOT NULL) AS closed_charge_off_amount_max,
  min(charge_off_amount) FILTER (WHERE closed_date IS NOT NULL) AS closed_charge_off_amount_min,
  avg(charge_off_amount) FILTER (WHERE closed_date IS NOT NULL) AS closed_charge_off_amount_avg,
  sum(original_amount) FILTER (WHERE closed_date IS NOT NULL) AS closed_original_amount_sum,
  max(original_amount) FILTER (WHERE closed_date IS NOT NULL) AS closed_original_amount_max,
  min(original_amount) FILTER (WHERE closed_date IS NOT NULL) AS closed_original_amount_min,
  avg(original_amount) FILTER (WHERE closed_date IS NOT NULL) AS closed_original_amount_avg,
  sum(tenure) FILTER (WHERE closed_date IS NOT NULL) AS closed_tenure_sum,
  max(tenure) FILTER (WHERE closed_date IS NOT NULL) AS closed_tenure_max,
  min(tenure) FILTER (WHERE closed_date IS NOT NULL) AS closed_tenure_min,
  avg(tenure) FILTER (WHERE closed_date IS NOT NULL) AS closed_tenure_avg,
  CASE WHEN count(*) FILTER (WHERE closed_date IS NOT NULL) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE closed_date IS NOT NULL) AS BIGINT) END AS closed_accounts,
  sum(amount_past_due) FILTER (WHERE sec) AS secured_amount_past_due_sum,
  max(amount_past_due) FILTER (WHERE sec) AS secured_amount_past_due_max,
  min(amount_past_due) FILTER (WHERE sec) AS secured_amount_past_due_min,
  avg(amount_past_due) FILTER (WHERE sec) AS secured_amount_past_due_avg,
  sum(current_balance) FILTER (WHERE sec) AS secured_current_balance_sum,
  max(current_balance) FILTER (WHERE sec) AS secured_current_balance_max,
  min(current_balance) FILTER (WHERE sec) AS secured_current_balance_min,
  avg(current_balance) FILTER (WHERE sec) AS secured_current_balance_avg,
  sum(charge_off_amount) FILTER (WHERE sec) AS secured_charge_off_amount_sum,
  max(charge_off_amount) FILTER (WHERE sec) AS secured_charge_off_amount_max,
  min(charge_off_amount) FILTER (WHERE sec) AS secured_charge_off_amount_min,
  avg(charge_off_amount) FILTER (WHERE sec) AS secured_charge_off_amount_avg,
  sum(original_amount) FILTER (WHERE sec) AS secured_original_amount_sum,
  max(original_amount) FILTER (WHERE sec) AS secured_original_amount_max,
  min(original_amount) FILTER (WHERE sec) AS secured_original_amount_min,
  avg(original_amount) FILTER (WHERE sec) AS secured_original_amount_avg,
  sum(tenure) FILTER (WHERE sec) AS secured_tenure_sum,
  max(tenure) FILTER (WHERE sec) AS secured_tenure_max,
  min(tenure) FILTER (WHERE sec) AS secured_tenure_min,
  avg(tenure) FILTER (WHERE sec) AS secured_tenure_avg,
  CASE WHEN count(*) FILTER (WHERE sec) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE sec) AS BIGINT) END AS secured_accounts,
  sum(amount_past_due) FILTER (WHERE NOT sec) AS unsecured_amount_past_due_sum,
  max(amount_past_due) FILTER (WHERE NOT sec) AS unsecured_amount_past_due_max,
  min(amount_past_due) FILTER (WHERE NOT sec) AS unsecured_amount_past_due_min,
  avg(amount_past_due) FILTER (WHERE NOT sec) AS unsecured_amount_past_due_avg,
  sum(current_balance) FILTER (WHERE NOT sec) AS unsecured_current_balance_sum,
  max(current_balance) FILTER (WHERE NOT sec) AS unsecured_current_balance_max,
  min(current_balance) FILTER (WHERE NOT sec) AS unsecured_current_balance_min,
  avg(current_balance) FILTER (WHERE NOT sec) AS unsecured_current_balance_avg,
  sum(charge_off_amount) FILTER (WHERE NOT sec) AS unsecured_charge_off_amount_sum,
  max(charge_off_amount) FILTER (WHERE NOT sec) AS unsecured_charge_off_amount_max,
  min(charge_off_amount) FILTER (WHERE NOT sec) AS unsecured_charge_off_amount_min,
  avg(charge_off_amount) FILTER (WHERE NOT sec) AS unsecured_charge_off_amount_avg,
  sum(original_amount) FILTER (WHERE NOT sec) AS unsecured_original_amount_sum,
  max(original_amount) FILTER (WHERE NOT sec) AS unsecured_original_amount_max,
  min(original_amount) FILTER (WHERE NOT sec) AS unsecured_original_amount_min,
  avg(original_amount) FILTER (WHERE NOT sec) AS unsecured_original_amount_avg,
  sum(tenure) FILTER (WHERE NOT sec) AS unsecured_tenure_sum,
  max(tenure) FILTER (WHERE NOT sec) AS unsecured_tenure_max,
  min(tenure) FILTER (WHERE NOT sec) AS unsecured_tenure_min,
  avg(tenure) FILTER (WHERE NOT sec) AS unsecured_tenure_avg,
  CASE WHEN count(*) FILTER (WHERE NOT sec) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE NOT sec) AS BIGINT) END AS unsecured_accounts,
  sum(amount_past_due) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_amount_past_due_sum,
  max(amount_past_due) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_amount_past_due_max,
  min(amount_past_due) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_amount_past_due_min,
  avg(amount_past_due) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_amount_past_due_avg,
  sum(current_balance) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_current_balance_sum,
  max(current_balance) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_current_balance_max,
  min(current_balance) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_current_balance_min,
  avg(current_balance) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_current_balance_avg,
  sum(charge_off_amount) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_charge_off_amount_sum,
  max(charge_off_amount) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_charge_off_amount_max,
  min(charge_off_amount) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_charge_off_amount_min,
  avg(charge_off_amount) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_charge_off_amount_avg,
  sum(original_amount) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_original_amount_sum,
  max(original_amount) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_original_amount_max,
  min(original_amount) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_original_amount_min,
  avg(original_amount) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_original_amount_avg,
  sum(tenure) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_tenure_sum,
  max(tenure) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_tenure_max,
  min(tenure) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_tenure_min,
  avg(tenure) FILTER (WHERE closed_date IS NULL AND sec) AS active_secured_tenure_avg,
  CASE WHEN count(*) FILTER (WHERE closed_date IS NULL AND sec) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE closed_date IS NULL AND sec) AS BIGINT) END AS active_secured_accounts,
  sum(amount_past_due) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_amount_past_due_sum,
  max(amount_past_due) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_amount_past_due_max,
  min(amount_past_due) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_amount_past_due_min,
  avg(amount_past_due) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_amount_past_due_avg,
  sum(current_balance) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_current_balance_sum,
  max(current_balance) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_current_balance_max,
  min(current_balance) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_current_balance_min,
  avg(current_balance) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_current_balance_avg,
  sum(charge_off_amount) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_charge_off_amount_sum,
  max(charge_off_amount) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_charge_off_amount_max,
  min(charge_off_amount) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_charge_off_amount_min,
  avg(charge_off_amount) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_charge_off_amount_avg,
  sum(original_amount) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_original_amount_sum,
  max(original_amount) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_original_amount_max,
  min(original_amount) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_original_amount_min,
  avg(original_amount) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_original_amount_avg,
  sum(tenure) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_tenure_sum,
  max(tenure) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_tenure_max,
  min(tenure) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_tenure_min,
  avg(tenure) FILTER (WHERE closed_date IS NULL AND NOT sec) AS active_unsecured_tenure_avg,
  CASE WHEN count(*) FILTER (WHERE closed_date IS NULL AND NOT sec) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE closed_date IS NULL AND NOT sec) AS BIGINT) END AS active_unsecured_accounts,
  sum(amount_past_due) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_amount_past_due_sum,
  max(amount_past_due) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_amount_past_due_max,
  min(amount_past_due) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_amount_past_due_min,
  avg(amount_past_due) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_amount_past_due_avg,
  sum(current_balance) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_current_balance_sum,
  max(current_balance) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_current_balance_max,
  min(current_balance) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_current_balance_min,
  avg(current_balance) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_current_balance_avg,
  sum(charge_off_amount) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_charge_off_amount_sum,
  max(charge_off_amount) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_charge_off_amount_max,
  min(charge_off_amount) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_charge_off_amount_min,
  avg(charge_off_amount) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_charge_off_amount_avg,
  sum(original_amount) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_original_amount_sum,
  max(original_amount) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_original_amount_max,
  min(original_amount) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_original_amount_min,
  avg(original_amount) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_original_amount_avg,
  sum(tenure) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_tenure_sum,
  max(tenure) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_tenure_max,
  min(tenure) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_tenure_min,
  avg(tenure) FILTER (WHERE closed_date IS NOT NULL AND sec) AS closed_secured_tenure_avg,
  CASE WHEN count(*) FILTER (WHERE closed_date IS NOT NULL AND sec) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE closed_date IS NOT NULL AND sec) AS BIGINT) END AS closed_secured_accounts,
  sum(amount_past_due) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_amount_past_due_sum,
  max(amount_past_due) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_amount_past_due_max,
  min(amount_past_due) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_amount_past_due_min,
  avg(amount_past_due) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_amount_past_due_avg,
  sum(current_balance) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_current_balance_sum,
  max(current_balance) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_current_balance_max,
  min(current_balance) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_current_balance_min,
  avg(current_balance) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_current_balance_avg,
  sum(charge_off_amount) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_charge_off_amount_sum,
  max(charge_off_amount) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_charge_off_amount_max,
  min(charge_off_amount) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_charge_off_amount_min,
  avg(charge_off_amount) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_charge_off_amount_avg,
  sum(original_amount) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_original_amount_sum,
  max(original_amount) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_original_amount_max,
  min(original_amount) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_original_amount_min,
  avg(original_amount) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_original_amount_avg,
  sum(tenure) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_tenure_sum,
  max(tenure) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_tenure_max,
  min(tenure) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_tenure_min,
  avg(tenure) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS closed_unsecured_tenure_avg,
  CASE WHEN count(*) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE closed_date IS NOT NULL AND NOT sec) AS BIGINT) END AS closed_unsecured_accounts,
  CAST(min(report_date - last_payment_date) FILTER (WHERE closed_date IS NULL) AS INTEGER) AS active_min_days_since_payment,
  CAST(max(report_date - last_payment_date) FILTER (WHERE closed_date IS NULL) AS INTEGER) AS active_max_days_since_payment
FROM t GROUP BY report_id
