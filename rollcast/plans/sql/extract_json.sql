-- Typed fields of the SMS fact payload; unparsable payloads and missing keys give NULL.
WITH s AS (SELECT *, CASE WHEN json_valid(fact) THEN fact END AS fj FROM sms_facts)
SELECT user_id, device_id, date,
       json_extract_string(fj, '$.category') AS category,
       json_extract_string(fj, '$.label') AS label,
       json_extract_string(fj, '$.mode_of_transaction') AS mode_of_transaction,
       TRY_CAST(json_extract_string(fj, '$.debit_amount') AS DOUBLE) AS debit_amount,
       TRY_CAST(json_extract_string(fj, '$.credit_amount') AS DOUBLE) AS credit_amount,
       TRY_CAST(json_extract_string(fj, '$.available_balance') AS DOUBLE) AS available_balance,
       TRY_CAST(json_extract_string(fj, '$.due_amount') AS DOUBLE) AS due_amount,
       TRY_CAST(json_extract_string(fj, '$.overdue_amount') AS DOUBLE) AS overdue_amount,
       TRY_CAST(json_extract_string(fj, '$.days_past_due') AS INTEGER) AS days_past_due
FROM s
