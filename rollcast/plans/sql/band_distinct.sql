-- Per user and cutoff: distinct loan-SMS senders and active days in the 1-7 and 8-30 day bands.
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
l AS (SELECT user_id, sms_day, sender_group FROM t WHERE category = 'loan' AND template_matched),
j AS (SELECT sp.user_id, sp.cutoff_date, l.sender_group, l.sms_day, CAST(sp.cutoff_date - l.sms_day AS INTEGER) AS lag
      FROM spine sp JOIN l ON l.user_id = sp.user_id AND l.sms_day BETWEEN sp.cutoff_date - 30 AND sp.cutoff_date - 1)
SELECT sp.user_id, sp.cutoff_date,
       CAST(count(DISTINCT CASE WHEN lag BETWEEN 1 AND 7 THEN sender_group END) AS BIGINT) AS senders_1_7,
       CAST(count(DISTINCT CASE WHEN lag BETWEEN 8 AND 30 THEN sender_group END) AS BIGINT) AS senders_8_30,
       CAST(count(DISTINCT CASE WHEN lag BETWEEN 1 AND 7 THEN sms_day END) AS BIGINT) AS active_days_1_7,
       CAST(count(DISTINCT CASE WHEN lag BETWEEN 8 AND 30 THEN sms_day END) AS BIGINT) AS active_days_8_30
FROM spine sp LEFT JOIN j ON j.user_id = sp.user_id AND j.cutoff_date = sp.cutoff_date
GROUP BY sp.user_id, sp.cutoff_date
