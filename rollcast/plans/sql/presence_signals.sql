-- 0/1 flags per status event from its payload.
WITH h AS (SELECT history_id, CASE WHEN json_valid(raw_response) THEN raw_response END AS j FROM mandate_history)
SELECT history_id,
  CASE WHEN length(json_extract_string(j, '$.raw_response.umrn')) > 0 THEN 1 ELSE 0 END AS has_umrn,
  CASE WHEN length(json_extract_string(j, '$.raw_response.upi.vpa')) > 0 THEN 1 ELSE 0 END AS has_vpa,
  CASE WHEN TRY_CAST(json_extract_string(j, '$.activation_debit_info.amount_su') AS DOUBLE) > 0 THEN 1 ELSE 0 END AS has_activation_debit,
  CASE WHEN lower(json_extract_string(j, '$.activation_debit_info.is_refund_required')) = 'true' THEN 1 ELSE 0 END AS refund_required
FROM h
