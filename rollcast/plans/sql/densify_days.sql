-- Every spine row with each of its 30 lookback days and that day's loan-SMS count.
WITH spine AS (SELECT DISTINCT user_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND user_id IS NOT NULL AND collect_date IS NOT NULL),
s AS (SELECT *, CAST(date AS DATE) AS sms_day, CASE WHEN json_valid(fact) THEN fact END AS fj FROM sms_facts),
t AS (SELECT *, json_extract_string(fj, '$.category') AS category, json_extract_string(fj, '$.label') AS label,
             json_extract_string(fj, '$.mode_of_transaction') AS mode_of_transaction,
             TRY_CAST(json_extract_string(fj, '$.debit_amount') AS DOUBLE) AS debit_amount,
             TRY_CAST(json_extract_string(fj, '$.credit_amount') AS DOUBLE) AS credit_amount,
             TRY_CAST(json_extract_string(fj, '$.available_balance') AS DOUBLE) AS available_balance,
             json_extract_string(fj, '$.cheque_number') AS cheque_number,
             json_extract_string(fj, '$.bounce_reason') AS bounce_reason
      FROM s),
d AS (SELECT user_id, sms_day, count(*) AS n FROM t WHERE category = 'loan' GROUP BY user_id, sms_day),
g AS (SELECT user_id, cutoff_date, CAST(lag AS INTEGER) AS lag, cutoff_date - CAST(lag AS INTEGER) AS day
      FROM spine, range(1, 31) r(lag))
SELECT g.user_id, g.cutoff_date, g.lag, g.day, CAST(coalesce(d.n, 0) AS BIGINT) AS loan_sms
FROM g LEFT JOIN d ON d.user_id = g.user_id AND d.sms_day = g.day
