-- Newest statement fetched on or before each cutoff day.
WITH spine AS (SELECT DISTINCT user_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND user_id IS NOT NULL AND collect_date IS NOT NULL)
SELECT user_id, cutoff_date, statement_id, created_at, data FROM (
  SELECT s.user_id, s.cutoff_date, b.statement_id, b.created_at, b.data, row_number() OVER (PARTITION BY s.user_id, s.cutoff_date ORDER BY b.created_at DESC, b.statement_id DESC) AS rn
  FROM spine s JOIN bank_statements b ON b.user_id = s.user_id AND CAST(b.created_at AS DATE) <= s.cutoff_date) WHERE rn = 1
