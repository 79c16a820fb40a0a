-- Local dates of app events; dates and business-hour flags of mandate events.
SELECT 'app' AS source, event_id AS id, CAST(event_time + INTERVAL 330 MINUTE AS DATE) AS local_date, CAST(NULL AS INTEGER) AS business_hours FROM app_events
UNION ALL
SELECT 'mandate', CAST(history_id AS VARCHAR), CAST(updated_at AS DATE), CASE WHEN hour(updated_at) BETWEEN 9 AND 18 THEN 1 ELSE 0 END FROM mandate_history
