-- Per loan at 3 DPD: repayment and legal-notice measures in three bands (each side aggregated on its own),
-- notice-candidate flags of the day and days since the last notice within 30 days.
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
ld AS (SELECT DISTINCT ON (loan_id, collect_date) loan_id, collect_date, actual_dpd, loan_status, collected_amount, due_amount, unpaid_amount FROM loan_daily),
act AS (SELECT * FROM ld WHERE upper(trim(loan_status)) = 'ACTIVE'),
paid AS (SELECT DISTINCT loan_id, collect_date FROM ld WHERE collected_amount >= 0.2 * due_amount),
nc AS (SELECT a.loan_id, a.collect_date,
  CASE WHEN a.actual_dpd BETWEEN 15 AND 29 AND NOT blocked AND NOT dun_recent THEN 1 ELSE 0 END AS dunning,
  CASE WHEN a.actual_dpd >= 30 AND NOT blocked AND NOT lrn_recent THEN 1 ELSE 0 END AS lrn
FROM (SELECT a.*,
   EXISTS (SELECT 1 FROM paid p WHERE p.loan_id = a.loan_id AND a.collect_date - p.collect_date BETWEEN 1 AND 15)
   OR EXISTS (SELECT 1 FROM hu WHERE hu.loan_id = a.loan_id AND hu.notice_type IN ('OTHERS', 'AVOID') AND hu.notice_date < a.collect_date) AS blocked,
   EXISTS (SELECT 1 FROM hu WHERE hu.loan_id = a.loan_id AND hu.notice_type = 'DUNNING' AND a.collect_date - hu.notice_date BETWEEN 1 AND 15) AS dun_recent,
   EXISTS (SELECT 1 FROM hu WHERE hu.loan_id = a.loan_id AND hu.notice_type = 'LRN' AND a.collect_date - hu.notice_date BETWEEN 1 AND 15) AS lrn_recent
  FROM act a) a
WHERE (a.actual_dpd BETWEEN 15 AND 29 AND NOT blocked AND NOT dun_recent) OR (a.actual_dpd >= 30 AND NOT blocked AND NOT lrn_recent)
),
sp AS (SELECT DISTINCT loan_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND loan_id IS NOT NULL AND collect_date IS NOT NULL),
pj AS (SELECT s.loan_id, s.cutoff_date, d.actual_dpd, d.collected_amount, d.due_amount, d.unpaid_amount, CAST(s.cutoff_date - d.collect_date AS INTEGER) AS lag FROM sp s JOIN ld d ON d.loan_id = s.loan_id AND d.collect_date BETWEEN s.cutoff_date - 30 AND s.cutoff_date - 1),
pa AS (SELECT loan_id, cutoff_date,
  coalesce(sum(CASE WHEN lag BETWEEN 1 AND 7 THEN collected_amount END), 0.0) AS collected_sum_1_to_7_d,
  coalesce(sum(CASE WHEN lag BETWEEN 8 AND 15 THEN collected_amount END), 0.0) AS collected_sum_8_to_15_d,
  coalesce(sum(CASE WHEN lag BETWEEN 16 AND 30 THEN collected_amount END), 0.0) AS collected_sum_16_to_30_d,
  coalesce(sum(CASE WHEN lag BETWEEN 1 AND 7 THEN due_amount END), 0.0) AS due_sum_1_to_7_d,
  coalesce(sum(CASE WHEN lag BETWEEN 8 AND 15 THEN due_amount END), 0.0) AS due_sum_8_to_15_d,
  coalesce(sum(CASE WHEN lag BETWEEN 16 AND 30 THEN due_amount END), 0.0) AS due_sum_16_to_30_d,
  coalesce(sum(CASE WHEN lag BETWEEN 1 AND 7 THEN unpaid_amount END), 0.0) AS unpaid_sum_1_to_7_d,
  coalesce(sum(CASE WHEN lag BETWEEN 8 AND 15 THEN unpaid_amount END), 0.0) AS unpaid_sum_8_to_15_d,
  coalesce(sum(CASE WHEN lag BETWEEN 16 AND 30 THEN unpaid_amount END), 0.0) AS unpaid_sum_16_to_30_d,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND collected_amount > 0 THEN 1 END) AS BIGINT) AS days_paid_1_to_7_d,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND collected_amount > 0 THEN 1 END) AS BIGINT) AS days_paid_8_to_15_d,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 30 AND collected_amount > 0 THEN 1 END) AS BIGINT) AS days_paid_16_to_30_d,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND collected_amount >= due_amount THEN 1 END) AS BIGINT) AS days_full_paid_1_to_7_d,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND collected_amount >= due_amount THEN 1 END) AS BIGINT) AS days_full_paid_8_to_15_d,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 30 AND collected_amount >= due_amount THEN 1 END) AS BIGINT) AS days_full_paid_16_to_30_d,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND collected_amount > 0 AND NOT (collected_amount >= due_amount) THEN 1 END) AS BIGINT) AS days_partial_paid_1_to_7_d,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND collected_amount > 0 AND NOT (collected_amount >= due_amount) THEN 1 END) AS BIGINT) AS days_partial_paid_8_to_15_d,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 30 AND collected_amount > 0 AND NOT (collected_amount >= due_amount) THEN 1 END) AS BIGINT) AS days_partial_paid_16_to_30_d,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND actual_dpd > 0 THEN 1 END) AS BIGINT) AS days_late_1_to_7_d,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND actual_dpd > 0 THEN 1 END) AS BIGINT) AS days_late_8_to_15_d,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 30 AND actual_dpd > 0 THEN 1 END) AS BIGINT) AS days_late_16_to_30_d,
  max(CASE WHEN lag BETWEEN 1 AND 7 THEN actual_dpd END) AS max_dpd_1_to_7_d,
  max(CASE WHEN lag BETWEEN 8 AND 15 THEN actual_dpd END) AS max_dpd_8_to_15_d,
  max(CASE WHEN lag BETWEEN 16 AND 30 THEN actual_dpd END) AS max_dpd_16_to_30_d
  FROM pj GROUP BY loan_id, cutoff_date),
nj AS (SELECT s.loan_id, s.cutoff_date, hu.notice_type, CAST(s.cutoff_date - hu.notice_date AS INTEGER) AS lag FROM sp s JOIN hu ON hu.loan_id = s.loan_id AND hu.notice_date BETWEEN s.cutoff_date - 30 AND s.cutoff_date - 1),
na AS (SELECT loan_id, cutoff_date,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND true THEN 1 END) AS BIGINT) AS notices_1_to_7_d,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND true THEN 1 END) AS BIGINT) AS notices_8_to_15_d,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 30 AND true THEN 1 END) AS BIGINT) AS notices_16_to_30_d,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND notice_type = 'DUNNING' THEN 1 END) AS BIGINT) AS dunning_notices_1_to_7_d,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND notice_type = 'DUNNING' THEN 1 END) AS BIGINT) AS dunning_notices_8_to_15_d,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 30 AND notice_type = 'DUNNING' THEN 1 END) AS BIGINT) AS dunning_notices_16_to_30_d,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND notice_type = 'LRN' THEN 1 END) AS BIGINT) AS lrn_notices_1_to_7_d,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND notice_type = 'LRN' THEN 1 END) AS BIGINT) AS lrn_notices_8_to_15_d,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 30 AND notice_type = 'LRN' THEN 1 END) AS BIGINT) AS lrn_notices_16_to_30_d,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND notice_type = 'OTHERS' THEN 1 END) AS BIGINT) AS others_notices_1_to_7_d,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND notice_type = 'OTHERS' THEN 1 END) AS BIGINT) AS others_notices_8_to_15_d,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 30 AND notice_type = 'OTHERS' THEN 1 END) AS BIGINT) AS others_notices_16_to_30_d,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND notice_type = 'AVOID' THEN 1 END) AS BIGINT) AS avoid_notices_1_to_7_d,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND notice_type = 'AVOID' THEN 1 END) AS BIGINT) AS avoid_notices_8_to_15_d,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 30 AND notice_type = 'AVOID' THEN 1 END) AS BIGINT) AS avoid_notices_16_to_30_d
  FROM nj GROUP BY loan_id, cutoff_date)
SELECT sp.loan_id, sp.cutoff_date, pa.collected_sum_1_to_7_d, pa.collected_sum_8_to_15_d, pa.collected_sum_16_to_30_d, pa.due_sum_1_to_7_d, pa.due_sum_8_to_15_d, pa.due_sum_16_to_30_d, pa.unpaid_sum_1_to_7_d, pa.unpaid_sum_8_to_15_d, pa.unpaid_sum_16_to_30_d, pa.days_paid_1_to_7_d, pa.days_paid_8_to_15_d, pa.days_paid_16_to_30_d, pa.days_full_paid_1_to_7_d, pa.days_full_paid_8_to_15_d, pa.days_full_paid_16_to_30_d, pa.days_partial_paid_1_to_7_d, pa.days_partial_paid_8_to_15_d, pa.days_partial_paid_16_to_30_d, pa.days_late_1_to_7_d, pa.days_late_8_to_15_d, pa.days_late_16_to_30_d, pa.max_dpd_1_to_7_d, pa.max_dpd_8_to_15_d, pa.max_dpd_16_to_30_d,
  coalesce(na.notices_1_to_7_d, 0) AS notices_1_to_7_d, coalesce(na.notices_8_to_15_d, 0) AS notices_8_to_15_d, coalesce(na.notices_16_to_30_d, 0) AS notices_16_to_30_d, coalesce(na.dunning_notices_1_to_7_d, 0) AS dunning_notices_1_to_7_d, coalesce(na.dunning_notices_8_to_15_d, 0) AS dunning_notices_8_to_15_d, coalesce(na.dunning_notices_16_to_30_d, 0) AS dunning_notices_16_to_30_d, coalesce(na.lrn_notices_1_to_7_d, 0) AS lrn_notices_1_to_7_d, coalesce(na.lrn_notices_8_to_15_d, 0) AS lrn_notices_8_to_15_d, coalesce(na.lrn_notices_16_to_30_d, 0) AS lrn_notices_16_to_30_d, coalesce(na.others_notices_1_to_7_d, 0) AS others_notices_1_to_7_d, coalesce(na.others_notices_8_to_15_d, 0) AS others_notices_8_to_15_d, coalesce(na.others_notices_16_to_30_d, 0) AS others_notices_16_to_30_d, coalesce(na.avoid_notices_1_to_7_d, 0) AS avoid_notices_1_to_7_d, coalesce(na.avoid_notices_8_to_15_d, 0) AS avoid_notices_8_to_15_d, coalesce(na.avoid_notices_16_to_30_d, 0) AS avoid_notices_16_to_30_d,
  coalesce(nc.dunning, 0) AS dunning_candidate, coalesce(nc.lrn, 0) AS lrn_candidate,
  (SELECT CAST(min(sp.cutoff_date - h2.notice_date) AS INTEGER) FROM hu h2 WHERE h2.loan_id = sp.loan_id AND sp.cutoff_date - h2.notice_date BETWEEN 1 AND 30) AS days_since_last_notice
FROM sp LEFT JOIN pa ON pa.loan_id = sp.loan_id AND pa.cutoff_date = sp.cutoff_date
LEFT JOIN na ON na.loan_id = sp.loan_id AND na.cutoff_date = sp.cutoff_date
LEFT JOIN nc ON nc.loan_id = sp.loan_id AND nc.collect_date = sp.cutoff_date
