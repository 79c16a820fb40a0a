-- Loans at 3 DPD on 2024-06-29 with label -1 and the day's picked repayment type.
WITH base AS (SELECT DISTINCT ON (loan_id, collect_date) * FROM loan_daily
    WHERE loan_active_as_on_date AND is_hcb_loan_ondate = 0 AND ideal_amount IS NOT NULL),
pick AS (SELECT loan_id, CAST(collect_at AS DATE) AS collect_day, repayment_id, type, collect_at, lender_lead_flag, settlement_mis_flag,
    row_number() OVER (PARTITION BY loan_id, CAST(collect_at AS DATE) ORDER BY CASE WHEN type = 'AUTO' THEN 1 ELSE 0 END, repayment_id) AS rn
    FROM repayments WHERE (status = 'SUCCESS' AND collected_amount_su > 0) OR ideal_amount_su > 0)
SELECT b.user_id, b.loan_id, b.collect_date AS cutoff_date, b.actual_dpd, b.tilldate_max_dpd, p.type AS repayment_type, CAST(NULL AS INTEGER) AS future_max_dpd, -1 AS target_risk_bucket_3d
FROM base b LEFT JOIN pick p ON p.loan_id = b.loan_id AND p.collect_day = b.collect_date AND p.rn = 1
WHERE b.collect_date = DATE '2024-06-29' AND b.actual_dpd = 3
