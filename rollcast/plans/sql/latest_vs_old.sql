-- Trends of the weekly DPD profile.
WITH days AS (SELECT DISTINCT loan_id, collect_date, actual_dpd FROM loan_daily),
sp AS (SELECT DISTINCT loan_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3),
paired AS (SELECT s.loan_id, s.cutoff_date, d.actual_dpd, CAST(s.cutoff_date - d.collect_date AS INTEGER) AS lag
    FROM sp s JOIN days d ON d.loan_id = s.loan_id AND d.collect_date BETWEEN s.cutoff_date - 30 AND s.cutoff_date - 1),
prof AS (SELECT s.loan_id, s.cutoff_date,
   CAST(count(CASE WHEN lag BETWEEN 1 AND 7 THEN 1 END) AS BIGINT) AS days_w1,
   CAST(count(CASE WHEN lag BETWEEN 23 AND 30 THEN 1 END) AS BIGINT) AS days_w4,
   max(CASE WHEN lag BETWEEN 1 AND 7 THEN actual_dpd END) AS w1, max(CASE WHEN lag BETWEEN 8 AND 15 THEN actual_dpd END) AS w2,
   max(CASE WHEN lag BETWEEN 16 AND 22 THEN actual_dpd END) AS w3, max(CASE WHEN lag BETWEEN 23 AND 30 THEN actual_dpd END) AS w4,
   max(p.actual_dpd) AS max_dpd_30d
   FROM sp s LEFT JOIN paired p ON p.loan_id = s.loan_id AND p.cutoff_date = s.cutoff_date GROUP BY s.loan_id, s.cutoff_date)
SELECT loan_id, cutoff_date, CASE WHEN w3 + w4 = 0 THEN NULL ELSE (w1 + w2) / (w3 + w4) END AS trend_sum, w1 - w3 AS trend_w1_w3,
  CASE WHEN least(w3, w4) = 0 THEN NULL ELSE greatest(w1, w2) / least(w3, w4) END AS trend_peak FROM prof
