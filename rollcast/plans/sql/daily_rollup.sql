-- Per user and day: bank SMS debit and credit counts, sums, minima, maxima and means.
WITH s AS (SELECT *, CAST(date AS DATE) AS sms_day, CASE WHEN json_valid(fact) THEN fact END AS fj FROM sms_facts),
t AS (SELECT *, json_extract_string(fj, '$.category') AS category, json_extract_string(fj, '$.label') AS label,
             json_extract_string(fj, '$.mode_of_transaction') AS mode_of_transaction,
             TRY_CAST(json_extract_string(fj, '$.debit_amount') AS DOUBLE) AS debit_amount,
             TRY_CAST(json_extract_string(fj, '$.credit_amount') AS DOUBLE) AS credit_amount,
             TRY_CAST(json_extract_string(fj, '$.available_balance') AS DOUBLE) AS available_balance,
             json_extract_string(fj, '$.cheque_number') AS cheque_number,
             json_extract_string(fj, '$.bounce_reason') AS bounce_reason
      FROM s)
SELECT user_id, sms_day,
       CAST(count(CASE WHEN label = 'debit' THEN debit_amount END) AS BIGINT) AS debit_count,
       CAST(coalesce(sum(CASE WHEN label = 'debit' THEN debit_amount END), 0) AS DOUBLE) AS debit_sum,
       min(CASE WHEN label = 'debit' THEN debit_amount END) AS debit_min,
       max(CASE WHEN label = 'debit' THEN debit_amount END) AS debit_max,
       avg(CASE WHEN label = 'debit' THEN debit_amount END) AS debit_avg,
       CAST(count(CASE WHEN label = 'credit' THEN credit_amount END) AS BIGINT) AS credit_count,
       CAST(coalesce(sum(CASE WHEN label = 'credit' THEN credit_amount END), 0) AS DOUBLE) AS credit_sum,
       min(CASE WHEN label = 'credit' THEN credit_amount END) AS credit_min,
       max(CASE WHEN label = 'credit' THEN credit_amount END) AS credit_max,
       avg(CASE WHEN label = 'credit' THEN credit_amount END) AS credit_avg
FROM t WHERE category = 'bank_account'
GROUP BY user_id, sms_day
