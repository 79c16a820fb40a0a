-- At most 1,000 cohort rows keeping the class ratio, ordered by a seeded md5 of the keys.
WITH base AS (SELECT DISTINCT ON (loan_id, collect_date) * FROM loan_daily
    WHERE loan_active_as_on_date AND is_hcb_loan_ondate = 0 AND ideal_amount IS NOT NULL AND collect_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
cohort AS (SELECT b.user_id, b.loan_id, b.collect_date AS cutoff_date, b.loan_status, b.ideal_amount AS edi, b.unpaid_amount, b.pos, b.actual_dpd, b.tilldate_max_dpd,
    CASE WHEN n.actual_dpd >= 4 THEN 1 ELSE 0 END AS target_risk_bucket_3d
    FROM base b JOIN base n ON n.loan_id = b.loan_id AND n.collect_date = b.collect_date + 1 WHERE b.actual_dpd = 3),
t AS (SELECT count(*) AS n, count(CASE WHEN target_risk_bucket_3d = 1 THEN 1 END) AS p FROM cohort),
q AS (SELECT n, p, least(greatest(1, CAST(round_even(1000.0 * p / n, 0) AS BIGINT)), p) AS qp FROM t),
o AS (SELECT c.user_id, c.loan_id, c.cutoff_date, c.target_risk_bucket_3d,
  row_number() OVER (PARTITION BY c.target_risk_bucket_3d = 1 ORDER BY md5(concat_ws('|', '7', c.user_id, CAST(c.loan_id AS VARCHAR), CAST(c.cutoff_date AS VARCHAR))), c.user_id, c.loan_id, c.cutoff_date) AS rn FROM cohort c)
SELECT user_id, loan_id, cutoff_date, target_risk_bucket_3d FROM o, q
WHERE q.n <= 1000 OR (target_risk_bucket_3d = 1 AND rn <= q.qp) OR (target_risk_bucket_3d <> 1 AND rn <= 1000 - q.qp)
