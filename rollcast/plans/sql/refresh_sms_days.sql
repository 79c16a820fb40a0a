-- Daily bank SMS totals over all messages; refreshed marks user-days with bank messages received since 2024-06-20.
WITH t AS (
    SELECT user_id, CAST(date AS DATE) AS sms_day, received_at, CASE WHEN json_valid(fact) THEN fact END AS f FROM sms_facts
),
b AS (
    SELECT *, CASE WHEN json_extract_string(f, '$.label') = 'debit'
                   THEN TRY_CAST(json_extract_string(f, '$.debit_amount') AS DOUBLE) END AS debit,
              CASE WHEN json_extract_string(f, '$.label') = 'credit'
                   THEN TRY_CAST(json_extract_string(f, '$.credit_amount') AS DOUBLE) END AS credit
    FROM t WHERE json_extract_string(f, '$.category') = 'bank_account'
)
SELECT user_id, sms_day, count(debit) AS debit_count, coalesce(sum(debit), 0) AS debit_sum,
       count(credit) AS credit_count, coalesce(sum(credit), 0) AS credit_sum,
       CAST(coalesce(bool_or(received_at >= TIMESTAMP '2024-06-20'), false) AS INTEGER) AS refreshed
FROM b GROUP BY 1, 2
