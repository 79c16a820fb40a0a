-- Active periods per mandate: count, total days and positive gaps between consecutive periods.
WITH items AS (SELECT mandate_id, unnest(from_json(CASE WHEN json_valid(active_duration_log) THEN active_duration_log END, '[{"START_DATE":"VARCHAR","END_DATE":"VARCHAR"}]')) AS it FROM mandates),
d AS (SELECT mandate_id, TRY_CAST(it.START_DATE AS DATE) AS s, TRY_CAST(it.END_DATE AS DATE) AS e FROM items),
k AS (SELECT *, lag(e) OVER (PARTITION BY mandate_id ORDER BY s, e) AS pe FROM d WHERE s IS NOT NULL AND e IS NOT NULL),
a AS (SELECT mandate_id, count(*) AS periods, sum(e - s) AS total_days, sum(CASE WHEN pe IS NOT NULL THEN greatest(s - pe, 0) ELSE 0 END) AS gap_days FROM k GROUP BY mandate_id)
SELECT m.mandate_id, CAST(coalesce(a.periods, 0) AS BIGINT) AS periods, CAST(a.total_days AS BIGINT) AS total_days, CAST(a.gap_days AS BIGINT) AS gap_days
FROM mandates m LEFT JOIN a USING (mandate_id)
