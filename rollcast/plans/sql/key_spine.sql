-- Distinct (user, cutoff) rows of loan-days at 3 DPD.
WITH spine AS (SELECT DISTINCT user_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND user_id IS NOT NULL AND collect_date IS NOT NULL)
SELECT * FROM spine
