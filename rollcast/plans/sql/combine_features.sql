-- The cohort with the 30-day loan-SMS count of its user and its predecessor loan's ratios.
WITH base AS (SELECT DISTINCT ON (loan_id, collect_date) * FROM loan_daily
    WHERE loan_active_as_on_date AND is_hcb_loan_ondate = 0 AND ideal_amount IS NOT NULL AND collect_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
cohort AS (SELECT b.user_id, b.loan_id, b.collect_date AS cutoff_date, b.actual_dpd, b.tilldate_max_dpd,
    CASE WHEN n.actual_dpd >= 4 THEN 1 ELSE 0 END AS target_risk_bucket_3d
    FROM base b JOIN base n ON n.loan_id = b.loan_id AND n.collect_date = b.collect_date + 1 WHERE b.actual_dpd = 3),
spine AS (SELECT DISTINCT user_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND user_id IS NOT NULL AND collect_date IS NOT NULL),
s AS (SELECT *, CAST(date AS DATE) AS sms_day, CASE WHEN json_valid(fact) THEN fact END AS fj FROM sms_facts),
d AS (SELECT user_id, sms_day, count(*) AS n FROM s WHERE json_extract_string(fj, '$.category') = 'loan' GROUP BY user_id, sms_day),
sm AS (SELECT sp.user_id, sp.cutoff_date, CAST(coalesce(sum(d.n), 0) AS BIGINT) AS loan_sms_30d FROM spine sp
   LEFT JOIN d ON d.user_id = sp.user_id AND d.sms_day BETWEEN sp.cutoff_date - 30 AND sp.cutoff_date - 1 GROUP BY sp.user_id, sp.cutoff_date),
pr AS (SELECT l.loan_id, CASE WHEN p.loan_amount = 0 THEN NULL ELSE l.loan_amount / p.loan_amount END AS amount_ratio,
   CAST(l.loan_disbursed_date - p.loan_disbursed_date AS INTEGER) AS days_between_disbursals FROM loans l LEFT JOIN loans p ON p.loan_id = l.last_loan_id),
cf AS (SELECT c.user_id, c.loan_id, c.cutoff_date, c.target_risk_bucket_3d, sm.loan_sms_30d, pr.amount_ratio, pr.days_between_disbursals
   FROM cohort c LEFT JOIN sm ON sm.user_id = c.user_id AND sm.cutoff_date = c.cutoff_date LEFT JOIN pr ON pr.loan_id = c.loan_id)
SELECT * FROM cf
