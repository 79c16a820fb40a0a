-- Per loan-day: mandate attempts, successes, success rate, modes tried and events so far.
WITH sp AS (SELECT DISTINCT loan_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND loan_id IS NOT NULL AND collect_date IS NOT NULL),
hist AS (SELECT sp.loan_id, sp.cutoff_date, m.mandate_id, h.history_id, h.status, h.updated_at, m.mode,
    CAST(sp.cutoff_date - CAST(m.mandate_created_at AS DATE) AS INTEGER) AS days_since_created
  FROM sp JOIN mandates m ON m.loan_id = sp.loan_id AND m.mandate_created_at <= CAST(sp.cutoff_date AS TIMESTAMP)
  JOIN mandate_history h ON h.mandate_id = m.mandate_id AND h.updated_at <= CAST(sp.cutoff_date AS TIMESTAMP))
SELECT loan_id, cutoff_date, CAST(count(DISTINCT mandate_id) AS BIGINT) AS attempts, CAST(count(DISTINCT CASE WHEN status = 'ACTIVE' THEN mandate_id END) AS BIGINT) AS successes,
  count(DISTINCT CASE WHEN status = 'ACTIVE' THEN mandate_id END) / count(DISTINCT mandate_id) AS success_rate, CAST(count(DISTINCT mode) AS BIGINT) AS modes_tried, CAST(count(*) AS BIGINT) AS events
FROM hist GROUP BY loan_id, cutoff_date
