-- Newest credit report pulled 0 to 90 days before each cutoff.
WITH spine AS (SELECT DISTINCT user_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND user_id IS NOT NULL AND collect_date IS NOT NULL)
SELECT user_id, cutoff_date, report_id, lag FROM (
  SELECT s.user_id, s.cutoff_date, b.report_id, CAST(s.cutoff_date - CAST(b.created_at AS DATE) AS INTEGER) AS lag, row_number() OVER (PARTITION BY s.user_id, s.cutoff_date ORDER BY b.created_at DESC, b.report_id DESC) AS rn
  FROM spine s JOIN bureau_reports b ON b.user_id = s.user_id AND s.cutoff_date - CAST(b.created_at AS DATE) BETWEEN 0 AND 90) WHERE rn = 1
