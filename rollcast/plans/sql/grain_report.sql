-- Rows, distinct users and distinct (loan, day) keys of the daily snapshot.
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST((SELECT count(*) FROM (SELECT DISTINCT loan_id, collect_date FROM loan_daily WHERE loan_id IS NOT NULL AND collect_date IS NOT NULL)) AS BIGINT) AS keys FROM loan_daily
