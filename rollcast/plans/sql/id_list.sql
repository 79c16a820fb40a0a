-- Sorted comma-joined mandate ids per loan and the newest one.
SELECT loan_id, array_to_string(list_sort(list_distinct(list(mandate_id))), ',') AS mandate_ids, arg_max(mandate_id, (mandate_created_at, mandate_id)) AS newest_mandate_id FROM mandates GROUP BY loan_id
