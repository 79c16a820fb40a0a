-- App and campaign events matching a delivered-loan-campaign or loan-exploration rule.
WITH e AS (SELECT *, CASE WHEN json_valid(event_properties) THEN event_properties END AS pj FROM app_events)
SELECT event_id, user_id, phone, event_time,
  CASE WHEN event_name = 'campaign_delivered' AND json_extract_string(pj, '$.campaign_type') = 'loan' AND lower(channel) LIKE '%whatsapp%' THEN 'loan_campaign' ELSE 'loan_explore' END AS matched_rule
FROM e WHERE (event_name = 'campaign_delivered' AND json_extract_string(pj, '$.campaign_type') = 'loan' AND lower(channel) LIKE '%whatsapp%')
  OR (event_name IN ('loan_offer_view', 'loan_explore') AND (lower(json_extract_string(pj, '$.screen')) LIKE 'loan%' OR lower(json_extract_string(pj, '$.screen')) LIKE 'offer%'))
