-- Per user and cutoff: the device with the most active SMS days in the last 30 days.
WITH spine AS (SELECT DISTINCT user_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND user_id IS NOT NULL AND collect_date IS NOT NULL),
d AS (SELECT DISTINCT user_id, device_id, CAST(date AS DATE) AS sms_day FROM sms_facts),
c AS (SELECT sp.user_id, sp.cutoff_date, d.device_id, count(*) AS active_days
      FROM spine sp JOIN d ON d.user_id = sp.user_id AND d.sms_day BETWEEN sp.cutoff_date - 30 AND sp.cutoff_date - 1
      GROUP BY sp.user_id, sp.cutoff_date, d.device_id)
SELECT user_id, cutoff_date, device_id, CAST(active_days AS BIGINT) AS active_days FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, cutoff_date
                                 ORDER BY active_days DESC, device_id ASC NULLS LAST) AS rn FROM c)
WHERE rn = 1
