-- Labelled loan-days at 3 DPD: label 1 when the next day's DPD is 4 or more.
WITH base AS (
    SELECT DISTINCT ON (loan_id, collect_date) *
    FROM loan_daily
    WHERE loan_active_as_on_date AND is_hcb_loan_ondate = 0 AND ideal_amount IS NOT NULL
      AND collect_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
),
pick AS (
    SELECT loan_id, CAST(collect_at AS DATE) AS collect_day, lender_lead_flag, settlement_mis_flag,
           row_number() OVER (PARTITION BY loan_id, CAST(collect_at AS DATE)
                              ORDER BY CASE WHEN type = 'AUTO' THEN 1 ELSE 0 END, repayment_id) AS rn
    FROM repayments
    WHERE (status = 'SUCCESS' AND collected_amount_su > 0) OR ideal_amount_su > 0
)
SELECT b.user_id, b.loan_id, b.collect_date AS cutoff_date, b.loan_status,
       CAST(b.collect_date - b.first_edi_date AS INTEGER) AS no_of_days_since_first_edi,
       b.ideal_amount AS edi, b.due_amount AS due_amount_bod, b.collected_amount AS collected_amount_eod,
       b.unpaid_amount, b.pos, b.actual_dpd, b.tilldate_max_dpd,
       CAST(CASE WHEN json_valid(b.repayments_transactions_split)
                      AND json_type(b.repayments_transactions_split) = 'OBJECT'
                 THEN len(json_keys(b.repayments_transactions_split)) ELSE 0 END AS INTEGER)
           AS no_of_modes_of_repayments_used,
       p.lender_lead_flag, p.settlement_mis_flag,
       CASE WHEN n.actual_dpd >= 4 THEN 1 ELSE 0 END AS target_risk_bucket_3d
FROM base b
JOIN base n ON n.loan_id = b.loan_id AND n.collect_date = b.collect_date + 1
LEFT JOIN pick p ON p.loan_id = b.loan_id AND p.collect_day = b.collect_date AND p.rn = 1
WHERE b.actual_dpd = 3
