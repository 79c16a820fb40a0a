-- Every SMS row, unchanged.
SELECT * FROM sms_facts
