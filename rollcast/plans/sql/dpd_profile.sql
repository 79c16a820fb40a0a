-- Per loan at 3 DPD: observed days and maximum DPD in weekly bands of the previous 30 days.
WITH days AS (SELECT DISTINCT loan_id, collect_date, actual_dpd FROM loan_daily),
spine AS (SELECT DISTINCT loan_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3),
paired AS (
    SELECT s.loan_id, s.cutoff_date, d.actual_dpd, CAST(s.cutoff_date - d.collect_date AS INTEGER) AS lag
    FROM spine s JOIN days d ON d.loan_id = s.loan_id
     AND d.collect_date BETWEEN s.cutoff_date - 30 AND s.cutoff_date - 1
)
SELECT s.loan_id, s.cutoff_date,
       CAST(count(CASE WHEN lag BETWEEN 1 AND 7 THEN 1 END) AS BIGINT) AS days_w1,
       CAST(count(CASE WHEN lag BETWEEN 8 AND 15 THEN 1 END) AS BIGINT) AS days_w2,
       CAST(count(CASE WHEN lag BETWEEN 16 AND 22 THEN 1 END) AS BIGINT) AS days_w3,
       CAST(count(CASE WHEN lag BETWEEN 23 AND 30 THEN 1 END) AS BIGINT) AS days_w4,
       max(CASE WHEN lag BETWEEN 1 AND 7 THEN actual_dpd END) AS max_dpd_w1,
       max(CASE WHEN lag BETWEEN 8 AND 15 THEN actual_dpd END) AS max_dpd_w2,
       max(CASE WHEN lag BETWEEN 16 AND 22 THEN actual_dpd END) AS max_dpd_w3,
       max(CASE WHEN lag BETWEEN 23 AND 30 THEN actual_dpd END) AS max_dpd_w4,
       CAST(count(p.lag) AS BIGINT) AS days_30d,
       max(p.actual_dpd) AS max_dpd_30d
FROM spine s LEFT JOIN paired p ON p.loan_id = s.loan_id AND p.cutoff_date = s.cutoff_date
GROUP BY s.loan_id, s.cutoff_date
