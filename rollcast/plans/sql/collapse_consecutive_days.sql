-- First day of each run of consecutive NACH-bounce days per user.
WITH s AS (SELECT *, CAST(date AS DATE) AS sms_day, CASE WHEN json_valid(fact) THEN fact END AS fj FROM sms_facts),
t AS (SELECT *, json_extract_string(fj, '$.category') AS category, json_extract_string(fj, '$.label') AS label,
             json_extract_string(fj, '$.mode_of_transaction') AS mode_of_transaction,
             TRY_CAST(json_extract_string(fj, '$.debit_amount') AS DOUBLE) AS debit_amount,
             TRY_CAST(json_extract_string(fj, '$.credit_amount') AS DOUBLE) AS credit_amount,
             TRY_CAST(json_extract_string(fj, '$.available_balance') AS DOUBLE) AS available_balance,
             json_extract_string(fj, '$.cheque_number') AS cheque_number,
             json_extract_string(fj, '$.bounce_reason') AS bounce_reason
      FROM s),
d AS (SELECT DISTINCT user_id, sms_day FROM t WHERE label = 'nach_bounce')
SELECT user_id, sms_day AS run_start FROM d
WHERE NOT EXISTS (SELECT 1 FROM d p WHERE p.user_id = d.user_id AND p.sms_day = d.sms_day - 1)
