-- The scoring cohorts of 2024-06-28 and 2024-06-29, each row once.
WITH sbase AS (SELECT DISTINCT ON (loan_id, collect_date) * FROM loan_daily
    WHERE loan_active_as_on_date AND is_hcb_loan_ondate = 0 AND ideal_amount IS NOT NULL)
SELECT user_id, loan_id, collect_date AS cutoff_date, actual_dpd, -1 AS target_risk_bucket_3d FROM sbase WHERE collect_date IN (DATE '2024-06-28', DATE '2024-06-29') AND actual_dpd = 3
