-- Active loan-days of loans disbursed since 2023-10-01 with loan age, remaining days and modes used.
WITH base AS (SELECT DISTINCT ON (loan_id, collect_date) * FROM loan_daily
    WHERE loan_active_as_on_date AND is_hcb_loan_ondate = 0 AND ideal_amount IS NOT NULL),
pick AS (SELECT loan_id, CAST(collect_at AS DATE) AS collect_day, repayment_id, type, collect_at, lender_lead_flag, settlement_mis_flag,
    row_number() OVER (PARTITION BY loan_id, CAST(collect_at AS DATE) ORDER BY CASE WHEN type = 'AUTO' THEN 1 ELSE 0 END, collect_at, repayment_id) AS rn
    FROM repayments WHERE (status = 'SUCCESS' AND collected_amount_su > 0) OR ideal_amount_su > 0)
SELECT b.user_id, b.loan_id, b.collect_date AS cutoff_date, b.actual_dpd,
  CAST(b.collect_date - l.loan_disbursed_date AS INTEGER) AS days_since_loan_start,
  CAST(l.actual_loan_end_date - b.collect_date AS INTEGER) AS days_remaining_for_loan_end,
  CAST(CASE WHEN json_valid(b.repayments_transactions_split) AND json_type(b.repayments_transactions_split) = 'OBJECT' THEN len(json_keys(b.repayments_transactions_split)) ELSE 0 END AS INTEGER) AS no_of_modes_of_repayments_used, p.lender_lead_flag
FROM base b JOIN loans l ON l.loan_id = b.loan_id AND l.loan_disbursed_date >= DATE '2023-10-01'
LEFT JOIN pick p ON p.loan_id = b.loan_id AND p.collect_day = b.collect_date AND p.rn = 1
