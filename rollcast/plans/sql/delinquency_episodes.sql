WITH days AS (SELECT DISTINCT loan_id, collect_date, actual_dpd, collected_amount FROM loan_daily),
late AS (SELECT *, (SELECT min(collect_date) FROM days n
                    WHERE n.loan_id = d.loan_id AND n.collect_date > d.collect_date AND n.actual_dpd <= 0) AS cured_on
         FROM days d WHERE actual_dpd > 0),
spells AS (SELECT loan_id, cured_on, min(collect_date) AS started, max(collect_date) AS last_late,
                  count(*) AS late_days, arg_min(actual_dpd, collect_date) AS opening_dpd, max(actual_dpd) AS peak_dpd
           FROM late GROUP BY loan_id, cured_on)
SELECT s.loan_id, started, last_late, late_days, opening_dpd, peak_dpd, cured_on,
       (SELECT coalesce(sum(collected_amount), 0) FROM days d
        WHERE d.loan_id = s.loan_id AND d.collect_date BETWEEN s.started AND coalesce(s.cured_on, DATE '9999-01-01')) AS collected
FROM spells s
