-- Per user and cutoff: ledger entry counts, totals, averages, running-balance statistics, described
-- entries and counterparties in three bands; the balance restarts at zero in each lookback.
WITH spine AS (SELECT DISTINCT user_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND user_id IS NOT NULL AND collect_date IS NOT NULL),
le AS (SELECT *, CASE WHEN amount > 0 THEN amount ELSE 0 END AS cr, CASE WHEN amount < 0 THEN -amount ELSE 0 END AS dr FROM ledger_entries WHERE deleted = 0 AND amount <> 0),
j AS (SELECT s.user_id, s.cutoff_date, le.*, CAST(s.cutoff_date - le.create_date AS INTEGER) AS lag FROM spine s JOIN le ON le.book_owner_id = s.user_id AND le.create_date BETWEEN s.cutoff_date - 30 AND s.cutoff_date - 1),
b AS (SELECT *, sum(amount) OVER (PARTITION BY user_id, cutoff_date, customer_id ORDER BY created_at_ts, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance FROM j),
-- Averages are means over days of each day's mean.
dm AS (SELECT user_id, cutoff_date, lag, avg(CASE WHEN amount > 0 THEN amount END) AS credit, avg(CASE WHEN amount < 0 THEN -amount END) AS debit, avg(balance) AS balance FROM b GROUP BY ALL),
m AS (SELECT user_id, cutoff_date,
  avg(CASE WHEN lag BETWEEN 1 AND 7 THEN credit END) AS credit_avg_1_to_7_d,
  avg(CASE WHEN lag BETWEEN 8 AND 15 THEN credit END) AS credit_avg_8_to_15_d,
  avg(CASE WHEN lag BETWEEN 16 AND 30 THEN credit END) AS credit_avg_16_to_30_d,
  avg(CASE WHEN lag BETWEEN 1 AND 7 THEN debit END) AS debit_avg_1_to_7_d,
  avg(CASE WHEN lag BETWEEN 8 AND 15 THEN debit END) AS debit_avg_8_to_15_d,
  avg(CASE WHEN lag BETWEEN 16 AND 30 THEN debit END) AS debit_avg_16_to_30_d,
  avg(CASE WHEN lag BETWEEN 1 AND 7 THEN balance END) AS balance_avg_1_to_7_d,
  avg(CASE WHEN lag BETWEEN 8 AND 15 THEN balance END) AS balance_avg_8_to_15_d,
  avg(CASE WHEN lag BETWEEN 16 AND 30 THEN balance END) AS balance_avg_16_to_30_d
FROM dm GROUP BY user_id, cutoff_date),
t AS (SELECT user_id, cutoff_date,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 THEN 1 END) AS BIGINT) AS entries_1_to_7_d,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 THEN 1 END) AS BIGINT) AS entries_8_to_15_d,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 30 THEN 1 END) AS BIGINT) AS entries_16_to_30_d,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND amount > 0 THEN 1 END) AS BIGINT) AS credit_count_1_to_7_d,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND amount > 0 THEN 1 END) AS BIGINT) AS credit_count_8_to_15_d,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 30 AND amount > 0 THEN 1 END) AS BIGINT) AS credit_count_16_to_30_d,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND amount < 0 THEN 1 END) AS BIGINT) AS debit_count_1_to_7_d,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND amount < 0 THEN 1 END) AS BIGINT) AS debit_count_8_to_15_d,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 30 AND amount < 0 THEN 1 END) AS BIGINT) AS debit_count_16_to_30_d,
  coalesce(sum(CASE WHEN lag BETWEEN 1 AND 7 THEN cr END), 0.0) AS credit_sum_1_to_7_d,
  coalesce(sum(CASE WHEN lag BETWEEN 8 AND 15 THEN cr END), 0.0) AS credit_sum_8_to_15_d,
  coalesce(sum(CASE WHEN lag BETWEEN 16 AND 30 THEN cr END), 0.0) AS credit_sum_16_to_30_d,
  coalesce(sum(CASE WHEN lag BETWEEN 1 AND 7 THEN dr END), 0.0) AS debit_sum_1_to_7_d,
  coalesce(sum(CASE WHEN lag BETWEEN 8 AND 15 THEN dr END), 0.0) AS debit_sum_8_to_15_d,
  coalesce(sum(CASE WHEN lag BETWEEN 16 AND 30 THEN dr END), 0.0) AS debit_sum_16_to_30_d,
  min(CASE WHEN lag BETWEEN 1 AND 7 THEN balance END) AS balance_min_1_to_7_d,
  min(CASE WHEN lag BETWEEN 8 AND 15 THEN balance END) AS balance_min_8_to_15_d,
  min(CASE WHEN lag BETWEEN 16 AND 30 THEN balance END) AS balance_min_16_to_30_d,
  max(CASE WHEN lag BETWEEN 1 AND 7 THEN balance END) AS balance_max_1_to_7_d,
  max(CASE WHEN lag BETWEEN 8 AND 15 THEN balance END) AS balance_max_8_to_15_d,
  max(CASE WHEN lag BETWEEN 16 AND 30 THEN balance END) AS balance_max_16_to_30_d,
  CAST(count(CASE WHEN lag BETWEEN 1 AND 7 AND length(trim(description)) > 0 THEN 1 END) AS BIGINT) AS described_entries_1_to_7_d,
  CAST(count(CASE WHEN lag BETWEEN 8 AND 15 AND length(trim(description)) > 0 THEN 1 END) AS BIGINT) AS described_entries_8_to_15_d,
  CAST(count(CASE WHEN lag BETWEEN 16 AND 30 AND length(trim(description)) > 0 THEN 1 END) AS BIGINT) AS described_entries_16_to_30_d,
  CAST(count(DISTINCT CASE WHEN lag BETWEEN 1 AND 7 THEN customer_id END) AS BIGINT) AS counterparties_1_to_7_d,
  CAST(count(DISTINCT CASE WHEN lag BETWEEN 8 AND 15 THEN customer_id END) AS BIGINT) AS counterparties_8_to_15_d,
  CAST(count(DISTINCT CASE WHEN lag BETWEEN 16 AND 30 THEN customer_id END) AS BIGINT) AS counterparties_16_to_30_d
FROM b GROUP BY user_id, cutoff_date)
SELECT t.*, m.* EXCLUDE (user_id, cutoff_date) FROM t JOIN m USING (user_id, cutoff_date)
