-- Per user and cutoff: ledger entries, credit and debit totals and mean daily credit in three bands.
WITH spine AS (SELECT DISTINCT user_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND user_id IS NOT NULL AND collect_date IS NOT NULL),
le AS (SELECT *, book_owner_id AS uid, CASE WHEN amount > 0 THEN amount ELSE 0 END AS cr, CASE WHEN amount < 0 THEN -amount ELSE 0 END AS dr FROM ledger_entries WHERE deleted = 0 AND amount <> 0),
daily AS (SELECT uid, create_date, count(*) AS n, sum(cr) AS cs, sum(dr) AS ds, avg(CASE WHEN amount > 0 THEN amount END) AS cm FROM le GROUP BY uid, create_date),
j AS (SELECT s.user_id, s.cutoff_date, d.*, CAST(s.cutoff_date - d.create_date AS INTEGER) AS lag FROM spine s JOIN daily d ON d.uid = s.user_id AND d.create_date BETWEEN s.cutoff_date - 30 AND s.cutoff_date - 1),
agg AS (SELECT user_id, cutoff_date,
  CAST(coalesce(sum(CASE WHEN lag BETWEEN 1 AND 7 THEN n END), 0) AS BIGINT) AS entries_1_to_7_d,
  CAST(coalesce(sum(CASE WHEN lag BETWEEN 8 AND 15 THEN n END), 0) AS BIGINT) AS entries_8_to_15_d,
  CAST(coalesce(sum(CASE WHEN lag BETWEEN 16 AND 30 THEN n END), 0) AS BIGINT) AS entries_16_to_30_d,
  CAST(coalesce(sum(CASE WHEN lag BETWEEN 1 AND 7 THEN cs END), 0) AS DOUBLE) AS credit_sum_1_to_7_d,
  CAST(coalesce(sum(CASE WHEN lag BETWEEN 8 AND 15 THEN cs END), 0) AS DOUBLE) AS credit_sum_8_to_15_d,
  CAST(coalesce(sum(CASE WHEN lag BETWEEN 16 AND 30 THEN cs END), 0) AS DOUBLE) AS credit_sum_16_to_30_d,
  CAST(coalesce(sum(CASE WHEN lag BETWEEN 1 AND 7 THEN ds END), 0) AS DOUBLE) AS debit_sum_1_to_7_d,
  CAST(coalesce(sum(CASE WHEN lag BETWEEN 8 AND 15 THEN ds END), 0) AS DOUBLE) AS debit_sum_8_to_15_d,
  CAST(coalesce(sum(CASE WHEN lag BETWEEN 16 AND 30 THEN ds END), 0) AS DOUBLE) AS debit_sum_16_to_30_d,
  avg(CASE WHEN lag BETWEEN 1 AND 7 THEN cm END) AS credit_avg_1_to_7_d,
  avg(CASE WHEN lag BETWEEN 8 AND 15 THEN cm END) AS credit_avg_8_to_15_d,
  avg(CASE WHEN lag BETWEEN 16 AND 30 THEN cm END) AS credit_avg_16_to_30_d
  FROM j GROUP BY user_id, cutoff_date)
SELECT * FROM agg
