-- Post-activation cancellations per loan and reason bucket.
WITH per AS (SELECT mandate_id, min(CASE WHEN status = 'ACTIVE' THEN updated_at END) AS fa, max(CASE WHEN status = 'CANCELLED' THEN updated_at END) AS lc FROM mandate_history GROUP BY mandate_id),
c AS (SELECT mandate_id FROM per WHERE lc > fa),
m AS (SELECT loan_id, mandate_id, CASE WHEN r LIKE '%settled loan%' OR r LIKE '%backfill mandate cancellation%' THEN 'SETTLEMENT_CLOSURE'
  WHEN r LIKE '%bulk cancellation%' OR r LIKE '%threaded script%' OR r LIKE '%backfill%' THEN 'BULK_OPERATION'
  WHEN r LIKE '%customer_cancelled%' OR r LIKE '%customer cancelled%' OR r LIKE '%user cancel%' THEN 'CUSTOMER_ACTION'
  WHEN r LIKE '%manual cancellation%' OR r LIKE '%foreclosed%' THEN 'MANUAL_OPERATION'
  WHEN r LIKE '%bank%' OR r LIKE '%reject%' OR r LIKE '%npci%' THEN 'BANK_OR_NPCI'
  WHEN r LIKE '%authentication%' OR r LIKE '%create_success%' OR r LIKE '%registration%' THEN 'AUTH_OR_REGISTRATION'
  WHEN r LIKE '%error%' OR r LIKE '%failed%' OR r LIKE '%failure%' OR r LIKE '%timeout%' THEN 'TECHNICAL_ERROR'
  ELSE 'UNKNOWN' END AS bucket, mandate_id IN (SELECT mandate_id FROM c) AS counted FROM (SELECT *, coalesce(lower(trim(mandate_status_reason)), '') AS r FROM mandates)),
p AS (SELECT loan_id, CAST(count(CASE WHEN counted AND bucket = 'SETTLEMENT_CLOSURE' THEN 1 END) AS BIGINT) AS settlement_closure, CAST(count(CASE WHEN counted AND bucket = 'BULK_OPERATION' THEN 1 END) AS BIGINT) AS bulk_operation, CAST(count(CASE WHEN counted AND bucket = 'CUSTOMER_ACTION' THEN 1 END) AS BIGINT) AS customer_action, CAST(count(CASE WHEN counted AND bucket = 'MANUAL_OPERATION' THEN 1 END) AS BIGINT) AS manual_operation, CAST(count(CASE WHEN counted AND bucket = 'BANK_OR_NPCI' THEN 1 END) AS BIGINT) AS bank_or_npci, CAST(count(CASE WHEN counted AND bucket = 'AUTH_OR_REGISTRATION' THEN 1 END) AS BIGINT) AS auth_or_registration, CAST(count(CASE WHEN counted AND bucket = 'TECHNICAL_ERROR' THEN 1 END) AS BIGINT) AS technical_error, CAST(count(CASE WHEN counted AND bucket = 'UNKNOWN' THEN 1 END) AS BIGINT) AS unknown FROM m GROUP BY loan_id)
SELECT *, settlement_closure + bulk_operation AS loan_end, customer_action + manual_operation + bank_or_npci + auth_or_registration + technical_error + unknown AS problem FROM p
