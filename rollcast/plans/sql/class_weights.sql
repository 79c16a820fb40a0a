-- Positive-class weight on the train split.
WITH base AS (SELECT DISTINCT ON (loan_id, collect_date) * FROM loan_daily
    WHERE loan_active_as_on_date AND is_hcb_loan_ondate = 0 AND ideal_amount IS NOT NULL AND collect_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
cohort AS (SELECT b.user_id, b.loan_id, b.collect_date AS cutoff_date, b.loan_status, b.ideal_amount AS edi, b.unpaid_amount, b.pos, b.actual_dpd, b.tilldate_max_dpd,
    CASE WHEN n.actual_dpd >= 4 THEN 1 ELSE 0 END AS target_risk_bucket_3d
    FROM base b JOIN base n ON n.loan_id = b.loan_id AND n.collect_date = b.collect_date + 1 WHERE b.actual_dpd = 3),
ranked AS (SELECT *, row_number() OVER (ORDER BY cutoff_date, loan_id) - 1 AS pos_, count(*) OVER () AS n_ FROM cohort),
split AS (SELECT *, CASE WHEN pos_ < CAST(floor(0.6 * n_) AS BIGINT) THEN 'train' WHEN pos_ < CAST(floor(0.8 * n_) AS BIGINT) THEN 'validation' ELSE 'test' END AS split FROM ranked)
SELECT CAST(count(CASE WHEN target_risk_bucket_3d = 1 THEN 1 END) AS BIGINT) AS positives, CAST(count(CASE WHEN target_risk_bucket_3d = 0 THEN 1 END) AS BIGINT) AS negatives, count(CASE WHEN target_risk_bucket_3d = 0 THEN 1 END) / greatest(count(CASE WHEN target_risk_bucket_3d = 1 THEN 1 END), 1) AS pos_weight FROM split WHERE split = 'train'
