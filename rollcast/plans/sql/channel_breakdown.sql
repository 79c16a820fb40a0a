-- Per user, cutoff, direction and channel: count and amount of bank SMS over the last 30 days.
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
b AS (SELECT user_id, sms_day, label AS direction,
             CASE upper(mode_of_transaction) WHEN 'UPI' THEN 'upi' WHEN 'ATM' THEN 'atm' WHEN 'NEFT' THEN 'transfer'
                  WHEN 'IMPS' THEN 'transfer' WHEN 'CHEQUE' THEN 'cheque' WHEN 'CASH' THEN 'cash' END AS channel,
             CASE WHEN label = 'debit' THEN debit_amount ELSE credit_amount END AS amt
      FROM t WHERE category = 'bank_account' AND label IN ('debit', 'credit'))
SELECT sp.user_id, sp.cutoff_date, b.direction, b.channel, CAST(count(*) AS BIGINT) AS n, sum(b.amt) AS amount
FROM spine sp JOIN b ON b.user_id = sp.user_id AND b.sms_day BETWEEN sp.cutoff_date - 30 AND sp.cutoff_date - 1
WHERE b.channel IS NOT NULL
GROUP BY sp.user_id, sp.cutoff_date, b.direction, b.channel
