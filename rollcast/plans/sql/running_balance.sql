-- Running signed ledger amount per user, counterparty and cutoff over the 30-day lookback.
WITH spine AS (SELECT DISTINCT user_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND user_id IS NOT NULL AND collect_date IS NOT NULL),
le AS (SELECT *, book_owner_id AS uid, CASE WHEN amount > 0 THEN amount ELSE 0 END AS cr, CASE WHEN amount < 0 THEN -amount ELSE 0 END AS dr FROM ledger_entries WHERE deleted = 0 AND amount <> 0),
j AS (SELECT s.user_id, s.cutoff_date, le.customer_id, le.transaction_id, le.created_at_ts, le.amount FROM spine s JOIN le ON le.uid = s.user_id AND le.create_date BETWEEN s.cutoff_date - 30 AND s.cutoff_date - 1)
SELECT user_id, cutoff_date, customer_id, transaction_id, sum(amount) OVER (PARTITION BY user_id, cutoff_date, customer_id ORDER BY created_at_ts, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance FROM j
