-- Active loan-days due a dunning (DPD 15-29) or final (30+) notice under the notice rules.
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
ld AS (SELECT DISTINCT ON (loan_id, collect_date) loan_id, collect_date, actual_dpd, loan_status, collected_amount, due_amount FROM loan_daily),
act AS (SELECT * FROM ld WHERE upper(trim(loan_status)) = 'ACTIVE'),
paid AS (SELECT DISTINCT loan_id, collect_date FROM ld WHERE collected_amount >= 0.2 * due_amount)
SELECT a.loan_id, a.collect_date,
  CASE WHEN a.actual_dpd BETWEEN 15 AND 29 AND NOT blocked AND NOT dun_recent THEN 1 ELSE 0 END AS dunning,
  CASE WHEN a.actual_dpd >= 30 AND NOT blocked AND NOT lrn_recent THEN 1 ELSE 0 END AS lrn
FROM (SELECT a.*,
   EXISTS (SELECT 1 FROM paid p WHERE p.loan_id = a.loan_id AND a.collect_date - p.collect_date BETWEEN 1 AND 15)
   OR EXISTS (SELECT 1 FROM hu WHERE hu.loan_id = a.loan_id AND hu.notice_type IN ('OTHERS', 'AVOID') AND hu.notice_date < a.collect_date) AS blocked,
   EXISTS (SELECT 1 FROM hu WHERE hu.loan_id = a.loan_id AND hu.notice_type = 'DUNNING' AND a.collect_date - hu.notice_date BETWEEN 1 AND 15) AS dun_recent,
   EXISTS (SELECT 1 FROM hu WHERE hu.loan_id = a.loan_id AND hu.notice_type = 'LRN' AND a.collect_date - hu.notice_date BETWEEN 1 AND 15) AS lrn_recent
  FROM act a) a
WHERE (a.actual_dpd BETWEEN 15 AND 29 AND NOT blocked AND NOT dun_recent) OR (a.actual_dpd >= 30 AND NOT blocked AND NOT lrn_recent)
