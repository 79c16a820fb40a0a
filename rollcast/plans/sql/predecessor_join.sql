-- Each loan with its previous loan's amount, tenure, instalment, amount ratio and days between disbursals.
SELECT l.loan_id, p.loan_amount AS prev_loan_amount, p.tenure_months AS prev_tenure_months, p.actual_ideal_edi AS prev_ideal_edi,
  CASE WHEN p.loan_amount = 0 THEN NULL ELSE l.loan_amount / p.loan_amount END AS amount_ratio, CAST(l.loan_disbursed_date - p.loan_disbursed_date AS INTEGER) AS days_between_disbursals
FROM loans l LEFT JOIN loans p ON p.loan_id = l.last_loan_id
