-- The scoring cohort's keys and the model's feature list, absent features as NULL.
WITH base AS (SELECT DISTINCT ON (loan_id, collect_date) * FROM loan_daily
    WHERE loan_active_as_on_date AND is_hcb_loan_ondate = 0 AND ideal_amount IS NOT NULL)
SELECT user_id, loan_id, collect_date AS cutoff_date, tilldate_max_dpd, CAST(NULL AS DOUBLE) AS edi, CAST(NULL AS DOUBLE) AS amount_ratio FROM base WHERE collect_date = DATE '2024-06-29' AND actual_dpd = 3
