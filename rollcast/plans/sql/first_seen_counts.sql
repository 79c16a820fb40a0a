-- Per user and cutoff: contacts first added in each band.
WITH spine AS (SELECT DISTINCT user_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND user_id IS NOT NULL AND collect_date IS NOT NULL),
ev AS (SELECT *, CAST(event_time + INTERVAL 330 MINUTE AS DATE) AS event_date FROM app_events),
c AS (SELECT user_id, json_extract_string(CASE WHEN json_valid(event_properties) THEN event_properties END, '$.contact_phone') AS contact, event_date FROM ev WHERE event_name = 'contact_added'),
f AS (SELECT user_id, contact, min(event_date) AS first_day FROM c WHERE contact IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id, contact)
SELECT s.user_id, s.cutoff_date,
  CAST(count(CASE WHEN s.cutoff_date - f.first_day BETWEEN 1 AND 7 THEN 1 END) AS BIGINT) AS new_contacts_1_to_7_d,
  CAST(count(CASE WHEN s.cutoff_date - f.first_day BETWEEN 8 AND 15 THEN 1 END) AS BIGINT) AS new_contacts_8_to_15_d,
  CAST(count(CASE WHEN s.cutoff_date - f.first_day BETWEEN 16 AND 30 THEN 1 END) AS BIGINT) AS new_contacts_16_to_30_d
FROM spine s LEFT JOIN f ON f.user_id = s.user_id GROUP BY s.user_id, s.cutoff_date
