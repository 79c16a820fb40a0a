-- Messages of distress on the dominant device per user, cutoff and lookback band.
WITH spine AS (SELECT DISTINCT user_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND user_id IS NOT NULL AND collect_date IS NOT NULL),
d AS (SELECT DISTINCT user_id, device_id, CAST(date AS DATE) AS sms_day FROM sms_facts),
c AS (SELECT sp.user_id, sp.cutoff_date, d.device_id, count(*) AS active_days
      FROM spine sp JOIN d ON d.user_id = sp.user_id AND d.sms_day BETWEEN sp.cutoff_date - 30 AND sp.cutoff_date - 1
      GROUP BY sp.user_id, sp.cutoff_date, d.device_id),
device AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, cutoff_date
                                 ORDER BY active_days DESC, device_id ASC NULLS LAST) AS rn FROM c) WHERE rn = 1),
bands(band, lo, hi) AS (VALUES ('1-2', 1, 2), ('3-4', 3, 4), ('5-6', 5, 6), ('7-8', 7, 8), ('9-11', 9, 11),
    ('12-14', 12, 14), ('1-7', 1, 7), ('8-14', 8, 14), ('15-21', 15, 21), ('22-30', 22, 30)),
m AS (SELECT user_id, device_id, CAST(date AS DATE) AS sms_day, CASE WHEN json_valid(fact) THEN fact END AS f FROM sms_facts),
k AS (SELECT *, json_extract_string(f, '$.category') AS category, json_extract_string(f, '$.label') AS label FROM m),
s AS (SELECT user_id, device_id, sms_day,
        CASE WHEN category = 'loan' AND label = 'reminder' AND coalesce(f->>'$.emi_overdue', f->>'$.late_fee',
             f->>'$.overdue_amount', f->>'$.days_past_due') IS NOT NULL THEN 1 ELSE 0 END AS loan_overdue,
        CASE WHEN category = 'loan' AND coalesce(f->>'$.loan_default', f->>'$.legal_action_taken') IS NOT NULL
             THEN 1 ELSE 0 END AS loan_default,
        CASE WHEN category = 'credit_card' AND label = 'reminder' AND coalesce(f->>'$.bill_overdue',
             f->>'$.days_past_due') IS NOT NULL THEN 1 ELSE 0 END AS card_overdue,
        CASE WHEN category = 'credit_card' AND coalesce(f->>'$.loan_default', f->>'$.legal_action_taken') IS NOT NULL
             THEN 1 ELSE 0 END AS card_default,
        CASE WHEN category = 'bank_account' AND coalesce(f->>'$.min_balance', f->>'$.min_balance_breach') IS NOT NULL
             THEN 1 ELSE 0 END AS low_balance
      FROM k)
SELECT d.user_id, d.cutoff_date, b.band, CAST(sum(loan_overdue) AS BIGINT) AS loan_overdue,
       CAST(sum(loan_default) AS BIGINT) AS loan_default, CAST(sum(card_overdue) AS BIGINT) AS card_overdue,
       CAST(sum(card_default) AS BIGINT) AS card_default, CAST(sum(low_balance) AS BIGINT) AS low_balance
FROM device d CROSS JOIN bands b
LEFT JOIN s ON s.user_id = d.user_id AND s.device_id IS NOT DISTINCT FROM d.device_id
           AND s.sms_day BETWEEN d.cutoff_date - b.hi AND d.cutoff_date - b.lo
GROUP BY 1, 2, 3
