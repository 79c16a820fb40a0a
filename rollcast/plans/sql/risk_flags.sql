-- Per user and cutoff: 0/1 flags for recent and rising bounces, no payment activity and a falling balance.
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
j AS (SELECT sp.user_id, sp.cutoff_date, t.label, t.available_balance, CAST(sp.cutoff_date - t.sms_day AS INTEGER) AS lag
      FROM spine sp JOIN t ON t.user_id = sp.user_id AND t.sms_day BETWEEN sp.cutoff_date - 30 AND sp.cutoff_date - 1),
a AS (SELECT user_id, cutoff_date,
             count(CASE WHEN label IN ('cheque_bounce', 'nach_bounce') AND lag <= 7 THEN 1 END) AS b1,
             count(CASE WHEN label IN ('cheque_bounce', 'nach_bounce') AND lag BETWEEN 8 AND 14 THEN 1 END) AS b2,
             count(CASE WHEN label = 'debit' THEN 1 END) AS debits,
             avg(CASE WHEN lag <= 7 THEN available_balance END) AS bal1,
             avg(CASE WHEN lag >= 8 THEN available_balance END) AS bal2
      FROM j GROUP BY user_id, cutoff_date)
SELECT sp.user_id, sp.cutoff_date,
       CASE WHEN coalesce(a.b1, 0) > 0 THEN 1 ELSE 0 END AS recent_bounce,
       CASE WHEN coalesce(a.b1, 0) > coalesce(a.b2, 0) THEN 1 ELSE 0 END AS rising_bounce,
       CASE WHEN coalesce(a.debits, 0) = 0 THEN 1 ELSE 0 END AS no_payment,
       CASE WHEN a.bal1 < a.bal2 THEN 1 ELSE 0 END AS falling_balance
FROM spine sp LEFT JOIN a ON a.user_id = sp.user_id AND a.cutoff_date = sp.cutoff_date
