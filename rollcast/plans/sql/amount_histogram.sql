-- Per user and cutoff: bank SMS debits and credits of the last 30 days in six amount buckets.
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
b AS (SELECT user_id, sms_day, CASE WHEN label = 'debit' THEN debit_amount END AS d,
             CASE WHEN label = 'credit' THEN credit_amount END AS c
      FROM t WHERE category = 'bank_account'),
j AS (SELECT sp.user_id, sp.cutoff_date, b.d, b.c FROM spine sp
      JOIN b ON b.user_id = sp.user_id AND b.sms_day BETWEEN sp.cutoff_date - 30 AND sp.cutoff_date - 1)
SELECT user_id, cutoff_date,
       CAST(count(CASE WHEN d > 1 AND d < 100 THEN 1 END) AS BIGINT) AS debit_b1,
       CAST(count(CASE WHEN d >= 100 AND d < 500 THEN 1 END) AS BIGINT) AS debit_b2,
       CAST(count(CASE WHEN d >= 500 AND d < 2000 THEN 1 END) AS BIGINT) AS debit_b3,
       CAST(count(CASE WHEN d >= 2000 AND d < 5000 THEN 1 END) AS BIGINT) AS debit_b4,
       CAST(count(CASE WHEN d >= 5000 AND d < 10000 THEN 1 END) AS BIGINT) AS debit_b5,
       CAST(count(CASE WHEN d >= 10000 THEN 1 END) AS BIGINT) AS debit_b6,
       CAST(count(CASE WHEN c > 1 AND c < 100 THEN 1 END) AS BIGINT) AS credit_b1,
       CAST(count(CASE WHEN c >= 100 AND c < 500 THEN 1 END) AS BIGINT) AS credit_b2,
       CAST(count(CASE WHEN c >= 500 AND c < 2000 THEN 1 END) AS BIGINT) AS credit_b3,
       CAST(count(CASE WHEN c >= 2000 AND c < 5000 THEN 1 END) AS BIGINT) AS credit_b4,
       CAST(count(CASE WHEN c >= 5000 AND c < 10000 THEN 1 END) AS BIGINT) AS credit_b5,
       CAST(count(CASE WHEN c >= 10000 THEN 1 END) AS BIGINT) AS credit_b6
FROM j GROUP BY user_id, cutoff_date
