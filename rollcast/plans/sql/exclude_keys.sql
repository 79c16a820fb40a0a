-- Loan-days of loans that are not paused and not in open foreclosure.
SELECT DISTINCT d.loan_id, d.collect_date, d.actual_dpd FROM loan_daily d
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.loan_id = d.loan_id AND (coalesce(l.collection_paused, false) OR (l.foreclosure_status IS NOT NULL AND l.actual_loan_end_date IS NULL)))
