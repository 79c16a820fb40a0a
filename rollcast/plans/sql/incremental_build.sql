-- Per loan-day at 3 DPD: mandates created before the cutoff's midnight and their distinct modes.
WITH sp AS (SELECT DISTINCT loan_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND loan_id IS NOT NULL AND collect_date IS NOT NULL)
SELECT sp.loan_id, sp.cutoff_date, CAST(count(m.mandate_id) AS BIGINT) AS mandates_created, CAST(count(DISTINCT m.mode) AS BIGINT) AS modes_tried
FROM sp LEFT JOIN mandates m ON m.loan_id = sp.loan_id AND m.mandate_created_at < CAST(sp.cutoff_date AS TIMESTAMP) GROUP BY sp.loan_id, sp.cutoff_date
