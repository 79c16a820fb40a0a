-- Seconds since the previous status event of the mandate, with rapid and slow flags.
WITH g AS (SELECT history_id, mandate_id, CAST(floor((epoch_us(updated_at) - epoch_us(lag(updated_at) OVER (PARTITION BY mandate_id ORDER BY updated_at, history_id))) / 1000000) AS BIGINT) AS gap_seconds FROM mandate_history)
SELECT history_id, mandate_id, CAST(gap_seconds AS BIGINT) AS gap_seconds,
  CASE WHEN gap_seconds IS NULL THEN NULL WHEN gap_seconds < 60 THEN 1 ELSE 0 END AS rapid,
  CASE WHEN gap_seconds IS NULL THEN NULL WHEN gap_seconds > 86400 THEN 1 ELSE 0 END AS slow FROM g
