-- First activation per mandate and each event's position relative to it.
WITH f AS (SELECT *, min(CASE WHEN status = 'ACTIVE' THEN updated_at END) OVER (PARTITION BY mandate_id) AS first_active FROM mandate_history)
SELECT history_id, first_active,
  CASE WHEN first_active IS NULL OR updated_at < first_active THEN 1 ELSE 0 END AS before_active,
  CASE WHEN status = 'CANCELLED' AND first_active IS NOT NULL AND updated_at > first_active THEN 1 ELSE 0 END AS cancel_after_active
FROM f
