-- Unnumbered cheque-bounce days without a numbered bounce of the user within one day.
WITH s AS (SELECT *, CAST(date AS DATE) AS sms_day, CASE WHEN json_valid(fact) THEN fact END AS fj FROM sms_facts),
t AS (SELECT *, json_extract_string(fj, '$.category') AS category, json_extract_string(fj, '$.label') AS label,
             json_extract_string(fj, '$.mode_of_transaction') AS mode_of_transaction,
             TRY_CAST(json_extract_string(fj, '$.debit_amount') AS DOUBLE) AS debit_amount,
             TRY_CAST(json_extract_string(fj, '$.credit_amount') AS DOUBLE) AS credit_amount,
             TRY_CAST(json_extract_string(fj, '$.available_balance') AS DOUBLE) AS available_balance,
             json_extract_string(fj, '$.cheque_number') AS cheque_number,
             json_extract_string(fj, '$.bounce_reason') AS bounce_reason
      FROM s),
b AS (SELECT user_id, sms_day AS bounce_day, (cheque_number IS NOT NULL AND trim(cheque_number) <> '' AND NOT regexp_full_match(trim(cheque_number), '0+')) AS numbered FROM t WHERE label = 'cheque_bounce')
SELECT DISTINCT u.user_id, u.bounce_day FROM b u
WHERE NOT u.numbered AND NOT EXISTS (
    SELECT 1 FROM b n WHERE n.numbered AND n.user_id = u.user_id AND abs(n.bounce_day - u.bounce_day) <= 1)
