-- Account-months past each DPD threshold within cumulative horizons.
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
   report_date, json_extract(it, '$.CAIS_Account_History') AS hnode FROM tl),
h1 AS (SELECT report_id, tl_pos, report_date, CASE WHEN json_type(hnode) = 'ARRAY' THEN hnode WHEN json_type(hnode) = 'OBJECT' THEN json_array(hnode) END AS hs FROM tlp),
h2 AS (SELECT report_id, tl_pos, report_date, hs, unnest(range(0, CAST(coalesce(json_array_length(hs), 0) AS BIGINT))) AS i FROM h1),
h3 AS (SELECT report_id, tl_pos, report_date, TRY_CAST(json_extract_string(hs, '$[' || i || '].Year') AS INTEGER) AS y, TRY_CAST(json_extract_string(hs, '$[' || i || '].Month') AS INTEGER) AS m,
   TRY_CAST(json_extract_string(hs, '$[' || i || '].Days_Past_Due') AS INTEGER) AS days_past_due FROM h2),
ph AS (SELECT report_id, tl_pos, make_date(y, m, 1) AS month_start, days_past_due, CAST(report_date - make_date(y, m, 1) AS INTEGER) AS lag FROM h3 WHERE y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12),
r AS (SELECT DISTINCT report_id FROM ph),
hz AS (SELECT report_id, CAST(30 * k AS INTEGER) AS horizon FROM r, range(1, 25) t(k))
SELECT hz.report_id, hz.horizon, CAST(count(CASE WHEN ph.days_past_due > 30 THEN 1 END) AS BIGINT) AS over_30, CAST(count(CASE WHEN ph.days_past_due > 60 THEN 1 END) AS BIGINT) AS over_60, CAST(count(CASE WHEN ph.days_past_due > 90 THEN 1 END) AS BIGINT) AS over_90, CAST(count(CASE WHEN ph.days_past_due > 120 THEN 1 END) AS BIGINT) AS over_120
FROM hz LEFT JOIN ph ON ph.report_id = hz.report_id AND ph.lag > 0 AND ph.lag <= hz.horizon GROUP BY hz.report_id, hz.horizon
