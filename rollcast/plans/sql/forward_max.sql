-- Highest DPD of each loan on the next day, matched by date.
WITH d AS (SELECT DISTINCT ON (loan_id, collect_date) loan_id, collect_date, actual_dpd FROM loan_daily)
SELECT a.loan_id, a.collect_date, a.actual_dpd, (SELECT max(b.actual_dpd) FROM d b WHERE b.loan_id = a.loan_id AND b.collect_date > a.collect_date AND b.collect_date <= a.collect_date + 1) AS future_max_dpd FROM d a
