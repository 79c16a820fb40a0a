-- Per loan-day: days since the loan's newest notice 1 to 30 days earlier.
WITH h AS (
  SELECT notice_row_id, log_source,
    CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.loan_id')), '[0-9]+') THEN TRY_CAST(trim(json_extract_string(payload, '$.loan_id')) AS BIGINT) END AS loan_id,
    coalesce(try_strptime(trim(json_extract_string(payload, '$.issuance_date')), '%d-%b-%y'), try_strptime(trim(json_extract_string(payload, '$.issuance_date')), '%Y-%m-%d'))::DATE AS notice_date,
    upper(trim(json_extract_string(payload, '$.notice_type'))) AS notice_type
  FROM notice_log WHERE log_source = 'sheet' AND json_valid(payload)
  UNION ALL
  SELECT notice_row_id, log_source,
    CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.loan_id')), '[0-9]+') THEN TRY_CAST(trim(json_extract_string(payload, '$.loan_id')) AS BIGINT) END,
    try_strptime(trim(json_extract_string(payload, '$.date')), '%Y-%m-%d')::DATE, upper(trim(notice_type))
  FROM notice_log WHERE log_source = 'tracker' AND json_valid(payload)
  UNION ALL
  SELECT notice_row_id, log_source, loan_id, issuance_date, upper(trim(notice_type)) FROM notice_log WHERE log_source = 'archive'),
hu AS (SELECT * FROM h WHERE loan_id IS NOT NULL AND notice_date IS NOT NULL),
sp AS (SELECT DISTINCT loan_id, collect_date AS cutoff_date FROM loan_daily)
SELECT sp.loan_id, sp.cutoff_date, CAST(min(CASE WHEN sp.cutoff_date - hu.notice_date BETWEEN 1 AND 30 THEN sp.cutoff_date - hu.notice_date END) AS INTEGER) AS days_since_last_notice
FROM sp LEFT JOIN hu ON hu.loan_id = sp.loan_id GROUP BY sp.loan_id, sp.cutoff_date
