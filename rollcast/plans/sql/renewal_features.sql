-- Per loan at 3 DPD: loan and predecessor attributes, an 11-measure DPD profile over four weekly bands and
-- the 30 days, days since disbursal and derived shares, ratios, deltas and trends.
WITH days AS (SELECT DISTINCT ON (loan_id, collect_date) loan_id, collect_date, actual_dpd FROM loan_daily),
sp AS (SELECT DISTINCT loan_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND loan_id IS NOT NULL AND collect_date IS NOT NULL),
j AS (SELECT s.loan_id, s.cutoff_date, d.actual_dpd, CAST(s.cutoff_date - d.collect_date AS INTEGER) AS lag FROM sp s JOIN days d ON d.loan_id = s.loan_id AND d.collect_date BETWEEN s.cutoff_date - 30 AND s.cutoff_date - 1),
p AS (SELECT loan_id, cutoff_date,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 THEN 1 END) AS BIGINT) AS days_w1,
  max(CASE WHEN lag BETWEEN 1 AND 7 THEN actual_dpd END) AS max_dpd_w1,
  min(CASE WHEN lag BETWEEN 1 AND 7 THEN actual_dpd END) AS min_dpd_w1,
  avg(CASE WHEN lag BETWEEN 1 AND 7 THEN actual_dpd END) AS avg_dpd_w1,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND actual_dpd = 0 THEN 1 END) AS BIGINT) AS days_dpd_0_w1,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND actual_dpd BETWEEN 1 AND 2 THEN 1 END) AS BIGINT) AS days_dpd_1_2_w1,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND actual_dpd BETWEEN 3 AND 5 THEN 1 END) AS BIGINT) AS days_dpd_3_5_w1,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND actual_dpd BETWEEN 6 AND 10 THEN 1 END) AS BIGINT) AS days_dpd_6_10_w1,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND actual_dpd >= 11 THEN 1 END) AS BIGINT) AS days_dpd_gt_10_w1,
  max(CASE WHEN lag BETWEEN 1 AND 7 THEN CASE WHEN actual_dpd = 0 THEN 1 ELSE 0 END END) AS ever_current_w1,
  max(CASE WHEN lag BETWEEN 1 AND 7 THEN CASE WHEN actual_dpd > 0 THEN 1 ELSE 0 END END) AS ever_late_w1,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 THEN 1 END) AS BIGINT) AS days_w2,
  max(CASE WHEN lag BETWEEN 8 AND 15 THEN actual_dpd END) AS max_dpd_w2,
  min(CASE WHEN lag BETWEEN 8 AND 15 THEN actual_dpd END) AS min_dpd_w2,
  avg(CASE WHEN lag BETWEEN 8 AND 15 THEN actual_dpd END) AS avg_dpd_w2,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND actual_dpd = 0 THEN 1 END) AS BIGINT) AS days_dpd_0_w2,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND actual_dpd BETWEEN 1 AND 2 THEN 1 END) AS BIGINT) AS days_dpd_1_2_w2,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND actual_dpd BETWEEN 3 AND 5 THEN 1 END) AS BIGINT) AS days_dpd_3_5_w2,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND actual_dpd BETWEEN 6 AND 10 THEN 1 END) AS BIGINT) AS days_dpd_6_10_w2,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND actual_dpd >= 11 THEN 1 END) AS BIGINT) AS days_dpd_gt_10_w2,
  max(CASE WHEN lag BETWEEN 8 AND 15 THEN CASE WHEN actual_dpd = 0 THEN 1 ELSE 0 END END) AS ever_current_w2,
  max(CASE WHEN lag BETWEEN 8 AND 15 THEN CASE WHEN actual_dpd > 0 THEN 1 ELSE 0 END END) AS ever_late_w2,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 22 THEN 1 END) AS BIGINT) AS days_w3,
  max(CASE WHEN lag BETWEEN 16 AND 22 THEN actual_dpd END) AS max_dpd_w3,
  min(CASE WHEN lag BETWEEN 16 AND 22 THEN actual_dpd END) AS min_dpd_w3,
  avg(CASE WHEN lag BETWEEN 16 AND 22 THEN actual_dpd END) AS avg_dpd_w3,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 22 AND actual_dpd = 0 THEN 1 END) AS BIGINT) AS days_dpd_0_w3,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 22 AND actual_dpd BETWEEN 1 AND 2 THEN 1 END) AS BIGINT) AS days_dpd_1_2_w3,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 22 AND actual_dpd BETWEEN 3 AND 5 THEN 1 END) AS BIGINT) AS days_dpd_3_5_w3,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 22 AND actual_dpd BETWEEN 6 AND 10 THEN 1 END) AS BIGINT) AS days_dpd_6_10_w3,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 22 AND actual_dpd >= 11 THEN 1 END) AS BIGINT) AS days_dpd_gt_10_w3,
  max(CASE WHEN lag BETWEEN 16 AND 22 THEN CASE WHEN actual_dpd = 0 THEN 1 ELSE 0 END END) AS ever_current_w3,
  max(CASE WHEN lag BETWEEN 16 AND 22 THEN CASE WHEN actual_dpd > 0 THEN 1 ELSE 0 END END) AS ever_late_w3,
  CAST(count(CASE WHEN lag BETWEEN 23 AND 30 THEN 1 END) AS BIGINT) AS days_w4,
  max(CASE WHEN lag BETWEEN 23 AND 30 THEN actual_dpd END) AS max_dpd_w4,
  min(CASE WHEN lag BETWEEN 23 AND 30 THEN actual_dpd END) AS min_dpd_w4,
  avg(CASE WHEN lag BETWEEN 23 AND 30 THEN actual_dpd END) AS avg_dpd_w4,
  CAST(count(CASE WHEN lag BETWEEN 23 AND 30 AND actual_dpd = 0 THEN 1 END) AS BIGINT) AS days_dpd_0_w4,
  CAST(count(CASE WHEN lag BETWEEN 23 AND 30 AND actual_dpd BETWEEN 1 AND 2 THEN 1 END) AS BIGINT) AS days_dpd_1_2_w4,
  CAST(count(CASE WHEN lag BETWEEN 23 AND 30 AND actual_dpd BETWEEN 3 AND 5 THEN 1 END) AS BIGINT) AS days_dpd_3_5_w4,
  CAST(count(CASE WHEN lag BETWEEN 23 AND 30 AND actual_dpd BETWEEN 6 AND 10 THEN 1 END) AS BIGINT) AS days_dpd_6_10_w4,
  CAST(count(CASE WHEN lag BETWEEN 23 AND 30 AND actual_dpd >= 11 THEN 1 END) AS BIGINT) AS days_dpd_gt_10_w4,
  max(CASE WHEN lag BETWEEN 23 AND 30 THEN CASE WHEN actual_dpd = 0 THEN 1 ELSE 0 END END) AS ever_current_w4,
  max(CASE WHEN lag BETWEEN 23 AND 30 THEN CASE WHEN actual_dpd > 0 THEN 1 ELSE 0 END END) AS ever_late_w4,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 30 THEN 1 END) AS BIGINT) AS days_30d,
  max(CASE WHEN lag BETWEEN 1 AND 30 THEN actual_dpd END) AS max_dpd_30d,
  min(CASE WHEN lag BETWEEN 1 AND 30 THEN actual_dpd END) AS min_dpd_30d,
  avg(CASE WHEN lag BETWEEN 1 AND 30 THEN actual_dpd END) AS avg_dpd_30d,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 30 AND actual_dpd = 0 THEN 1 END) AS BIGINT) AS days_dpd_0_30d,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 30 AND actual_dpd BETWEEN 1 AND 2 THEN 1 END) AS BIGINT) AS days_dpd_1_2_30d,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 30 AND actual_dpd BETWEEN 3 AND 5 THEN 1 END) AS BIGINT) AS days_dpd_3_5_30d,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 30 AND actual_dpd BETWEEN 6 AND 10 THEN 1 END) AS BIGINT) AS days_dpd_6_10_30d,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 30 AND actual_dpd >= 11 THEN 1 END) AS BIGINT) AS days_dpd_gt_10_30d,
  max(CASE WHEN lag BETWEEN 1 AND 30 THEN CASE WHEN actual_dpd = 0 THEN 1 ELSE 0 END END) AS ever_current_30d,
  max(CASE WHEN lag BETWEEN 1 AND 30 THEN CASE WHEN actual_dpd > 0 THEN 1 ELSE 0 END END) AS ever_late_30d
  FROM j GROUP BY loan_id, cutoff_date),
pr AS (SELECT l.loan_id, p.loan_amount AS prev_loan_amount, p.tenure_months AS prev_tenure_months, p.actual_ideal_edi AS prev_ideal_edi,
  CASE WHEN p.loan_amount = 0 THEN NULL ELSE l.loan_amount / p.loan_amount END AS amount_ratio, CAST(l.loan_disbursed_date - p.loan_disbursed_date AS INTEGER) AS days_between_disbursals
  FROM loans l LEFT JOIN loans p ON p.loan_id = l.last_loan_id),
o AS (SELECT sp.loan_id, sp.cutoff_date, l.loan_amount, l.tenure_months, l.actual_ideal_edi, pr.prev_loan_amount, pr.prev_tenure_months, pr.prev_ideal_edi,
  pr.amount_ratio, pr.days_between_disbursals, p.days_w1, p.max_dpd_w1, p.min_dpd_w1, p.avg_dpd_w1, p.days_dpd_0_w1, p.days_dpd_1_2_w1, p.days_dpd_3_5_w1, p.days_dpd_6_10_w1, p.days_dpd_gt_10_w1, p.ever_current_w1, p.ever_late_w1, p.days_w2, p.max_dpd_w2, p.min_dpd_w2, p.avg_dpd_w2, p.days_dpd_0_w2, p.days_dpd_1_2_w2, p.days_dpd_3_5_w2, p.days_dpd_6_10_w2, p.days_dpd_gt_10_w2, p.ever_current_w2, p.ever_late_w2, p.days_w3, p.max_dpd_w3, p.min_dpd_w3, p.avg_dpd_w3, p.days_dpd_0_w3, p.days_dpd_1_2_w3, p.days_dpd_3_5_w3, p.days_dpd_6_10_w3, p.days_dpd_gt_10_w3, p.ever_current_w3, p.ever_late_w3, p.days_w4, p.max_dpd_w4, p.min_dpd_w4, p.avg_dpd_w4, p.days_dpd_0_w4, p.days_dpd_1_2_w4, p.days_dpd_3_5_w4, p.days_dpd_6_10_w4, p.days_dpd_gt_10_w4, p.ever_current_w4, p.ever_late_w4, p.days_30d, p.max_dpd_30d, p.min_dpd_30d, p.avg_dpd_30d, p.days_dpd_0_30d, p.days_dpd_1_2_30d, p.days_dpd_3_5_30d, p.days_dpd_6_10_30d, p.days_dpd_gt_10_30d, p.ever_current_30d, p.ever_late_30d, CAST(sp.cutoff_date - l.loan_disbursed_date AS INTEGER) AS days_since_disbursal
  FROM sp LEFT JOIN loans l ON l.loan_id = sp.loan_id LEFT JOIN pr ON pr.loan_id = sp.loan_id LEFT JOIN p ON p.loan_id = sp.loan_id AND p.cutoff_date = sp.cutoff_date)
SELECT *, CASE WHEN days_30d = 0 THEN NULL ELSE (days_30d - days_dpd_0_30d) / days_30d END AS late_share_30d,
  actual_ideal_edi / (abs(max_dpd_30d) + 1.0) AS edi_per_max_dpd, avg_dpd_w1 - avg_dpd_w2 AS avg_dpd_delta_w1_w2, avg_dpd_w1 - avg_dpd_w4 AS avg_dpd_delta_w1_w4,
  coalesce(ever_late_w1, 0) AS late_flag_w1, CASE WHEN max_dpd_w3 + max_dpd_w4 = 0 THEN NULL ELSE (max_dpd_w1 + max_dpd_w2) / (max_dpd_w3 + max_dpd_w4) END AS trend_sum
FROM o
