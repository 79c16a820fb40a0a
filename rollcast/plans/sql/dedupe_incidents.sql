-- Cheque-bounce incidents per user and day, counted once across numbered and unnumbered messages.
WITH s AS (SELECT *, CAST(date AS DATE) AS sms_day, CASE WHEN json_valid(fact) THEN fact END AS fj FROM sms_facts),
t AS (SELECT *, json_extract_string(fj, '$.category') AS category, json_extract_string(fj, '$.label') AS label,
             json_extract_string(fj, '$.mode_of_transaction') AS mode_of_transaction,
             TRY_CAST(json_extract_string(fj, '$.debit_amount') AS DOUBLE) AS debit_amount,
             TRY_CAST(json_extract_string(fj, '$.credit_amount') AS DOUBLE) AS credit_amount,
             TRY_CAST(json_extract_string(fj, '$.available_balance') AS DOUBLE) AS available_balance,
             json_extract_string(fj, '$.cheque_number') AS cheque_number,
             json_extract_string(fj, '$.bounce_reason') AS bounce_reason
      FROM s),
b AS (SELECT user_id, sms_day AS bounce_day, (cheque_number IS NOT NULL AND trim(cheque_number) <> '' AND NOT regexp_full_match(trim(cheque_number), '0+')) AS numbered, trim(cheque_number) AS ident FROM t
      WHERE label = 'cheque_bounce' AND (lower(bounce_reason) LIKE '%insufficient%' OR lower(bounce_reason) LIKE '%funds%')),
idays AS (SELECT DISTINCT user_id, ident, bounce_day FROM b WHERE numbered),
ikept AS (SELECT user_id, bounce_day, ident AS identifier FROM idays i
          WHERE NOT EXISTS (SELECT 1 FROM idays p WHERE p.user_id = i.user_id AND p.ident = i.ident
                                                   AND p.bounce_day = i.bounce_day - 1)),
udays AS (SELECT DISTINCT user_id, bounce_day FROM b WHERE NOT numbered),
uruns AS (SELECT * FROM udays u WHERE NOT EXISTS (SELECT 1 FROM udays p WHERE p.user_id = u.user_id
                                                                       AND p.bounce_day = u.bounce_day - 1)),
ukept AS (SELECT user_id, bounce_day, CAST(NULL AS VARCHAR) AS identifier FROM uruns u
          WHERE NOT EXISTS (SELECT 1 FROM b n WHERE n.numbered AND n.user_id = u.user_id
                                              AND abs(n.bounce_day - u.bounce_day) <= 1)),
bothsets AS (SELECT * FROM ikept UNION SELECT * FROM ukept)
SELECT user_id, bounce_day,
       CAST(count(DISTINCT identifier) + max(CASE WHEN identifier IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS incidents
FROM bothsets GROUP BY user_id, bounce_day
