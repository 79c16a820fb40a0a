-- SMS rows of cohort users dated within [min cutoff - 30, max cutoff).
WITH spine AS (SELECT DISTINCT user_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND user_id IS NOT NULL AND collect_date IS NOT NULL),
bounds AS (SELECT min(cutoff_date) AS lo, max(cutoff_date) AS hi FROM spine)
SELECT s.user_id, s.device_id, s.date, s.fact FROM sms_facts s, bounds
WHERE s.user_id IN (SELECT user_id FROM spine)
  AND CAST(s.date AS DATE) >= bounds.lo - 30 AND CAST(s.date AS DATE) < bounds.hi
