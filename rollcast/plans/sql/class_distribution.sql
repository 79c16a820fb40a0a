-- Rows and share per label of the training cohort.
WITH base AS (SELECT DISTINCT ON (loan_id, collect_date) * FROM loan_daily
    WHERE loan_active_as_on_date AND is_hcb_loan_ondate = 0 AND ideal_amount IS NOT NULL AND collect_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
cohort AS (SELECT b.user_id, b.loan_id, b.collect_date AS cutoff_date, b.loan_status, b.ideal_amount AS edi, b.unpaid_amount, b.pos, b.actual_dpd, b.tilldate_max_dpd,
    CASE WHEN n.actual_dpd >= 4 THEN 1 ELSE 0 END AS target_risk_bucket_3d
    FROM base b JOIN base n ON n.loan_id = b.loan_id AND n.collect_date = b.collect_date + 1 WHERE b.actual_dpd = 3)
SELECT target_risk_bucket_3d, CAST(count(*) AS BIGINT) AS cnt, 100.0 * count(*) / sum(count(*)) OVER () AS perc_cnt FROM cohort GROUP BY 1
