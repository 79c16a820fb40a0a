-- Tradelines opened or closed within set horizons of the report date.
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
   report_date, json_extract(it, '$.CAIS_Account_History') AS hnode FROM tl)
SELECT b.report_id, CAST(count(CASE WHEN report_date - open_date BETWEEN 0 AND 60 THEN 1 END) AS BIGINT) AS opened_60d, CAST(count(CASE WHEN report_date - open_date BETWEEN 0 AND 90 THEN 1 END) AS BIGINT) AS opened_90d, CAST(count(CASE WHEN report_date - open_date BETWEEN 0 AND 120 THEN 1 END) AS BIGINT) AS opened_120d, CAST(count(CASE WHEN report_date - open_date BETWEEN 0 AND 180 THEN 1 END) AS BIGINT) AS opened_180d, CAST(count(CASE WHEN report_date - open_date BETWEEN 0 AND 360 THEN 1 END) AS BIGINT) AS opened_360d, CAST(count(CASE WHEN report_date - closed_date BETWEEN 0 AND 60 THEN 1 END) AS BIGINT) AS closed_60d, CAST(count(CASE WHEN report_date - closed_date BETWEEN 0 AND 90 THEN 1 END) AS BIGINT) AS closed_90d, CAST(count(CASE WHEN report_date - closed_date BETWEEN 0 AND 120 THEN 1 END) AS BIGINT) AS closed_120d, CAST(count(CASE WHEN report_date - closed_date BETWEEN 0 AND 180 THEN 1 END) AS BIGINT) AS closed_180d, CAST(count(CASE WHEN report_date - closed_date BETWEEN 0 AND 360 THEN 1 END) AS BIGINT) AS closed_360d
FROM bureau_reports b LEFT JOIN tlp ON tlp.report_id = b.report_id GROUP BY b.report_id
