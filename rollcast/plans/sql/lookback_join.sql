-- Each spine row with its user's app events 1 to 30 local days before the cutoff.
WITH spine AS (SELECT DISTINCT user_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND user_id IS NOT NULL AND collect_date IS NOT NULL),
ev AS (SELECT *, CAST(event_time + INTERVAL 330 MINUTE AS DATE) AS event_date FROM app_events)
SELECT s.user_id, s.cutoff_date, ev.event_id, ev.event_name, CAST(s.cutoff_date - ev.event_date AS INTEGER) AS lag
FROM spine s JOIN ev ON ev.user_id = s.user_id AND ev.event_date BETWEEN s.cutoff_date - 30 AND s.cutoff_date - 1
