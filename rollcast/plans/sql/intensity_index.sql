-- Weekly app-open rates over the smallest non-zero weekly rate; latest, old and their ratio.
WITH spine AS (SELECT DISTINCT user_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND user_id IS NOT NULL AND collect_date IS NOT NULL),
ev AS (SELECT *, CAST(event_time + INTERVAL 330 MINUTE AS DATE) AS event_date FROM app_events),
c AS (SELECT s.user_id, s.cutoff_date,
   count(CASE WHEN s.cutoff_date - ev.event_date BETWEEN 1 AND 7 THEN 1 END) / 7.0 AS r1,
   count(CASE WHEN s.cutoff_date - ev.event_date BETWEEN 8 AND 14 THEN 1 END) / 7.0 AS r2,
   count(CASE WHEN s.cutoff_date - ev.event_date BETWEEN 15 AND 21 THEN 1 END) / 7.0 AS r3,
   count(CASE WHEN s.cutoff_date - ev.event_date BETWEEN 22 AND 30 THEN 1 END) / 9.0 AS r4
   FROM spine s LEFT JOIN ev ON ev.user_id = s.user_id AND ev.event_name = 'app_open' AND ev.event_date BETWEEN s.cutoff_date - 30 AND s.cutoff_date - 1
   GROUP BY s.user_id, s.cutoff_date),
m AS (SELECT *, least(CASE WHEN r1 > 0 THEN r1 END, CASE WHEN r2 > 0 THEN r2 END, CASE WHEN r3 > 0 THEN r3 END, CASE WHEN r4 > 0 THEN r4 END) AS mn FROM c),
i AS (SELECT user_id, cutoff_date, coalesce(r1 / mn, 0) + coalesce(r2 / mn, 0) AS latest, coalesce(r3 / mn, 0) + coalesce(r4 / mn, 0) AS old FROM m)
SELECT user_id, cutoff_date, latest, old, CASE WHEN old = 0 THEN 0.0 ELSE latest / old END AS ratio FROM i
