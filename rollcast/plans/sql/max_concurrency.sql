-- Peak number of mandates alive at once per loan, overall and per mode.
WITH last AS (SELECT mandate_id, max(updated_at) AS le FROM mandate_history GROUP BY mandate_id),
iv AS (SELECT m.loan_id, m.mode, m.mandate_created_at AS s, greatest(coalesce(m.mandate_end_at, last.le, TIMESTAMP '2024-07-01 00:00:00'), m.mandate_created_at) AS e
  FROM mandates m LEFT JOIN last USING (mandate_id)),
both_ AS (SELECT loan_id, mode, s, e FROM iv UNION ALL SELECT loan_id, 'ALL', s, e FROM iv),
pts AS (SELECT loan_id, mode, s AS t, 1 AS d FROM both_ UNION ALL SELECT loan_id, mode, e, -1 FROM both_),
run AS (SELECT loan_id, mode, sum(d) OVER (PARTITION BY loan_id, mode ORDER BY t, d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS o FROM pts)
SELECT loan_id, mode, CAST(greatest(max(o), 0) AS BIGINT) AS peak FROM run GROUP BY loan_id, mode
