-- Campaign events joined to users on the normal form of their phones.
WITH u AS (SELECT DISTINCT user_id, right(replace(replace(phone, '+91', ''), ' ', ''), 10) AS phone10 FROM loans WHERE phone IS NOT NULL),
e AS (SELECT event_id, event_name, event_time, right(replace(replace(phone, '+91', ''), ' ', ''), 10) AS phone10 FROM app_events WHERE phone IS NOT NULL)
SELECT e.event_id, e.event_name, e.event_time, u.user_id, e.phone10 FROM e JOIN u ON u.phone10 = e.phone10
