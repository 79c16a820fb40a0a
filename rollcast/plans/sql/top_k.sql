-- The 20 loans with the most cancelled mandates.
SELECT loan_id, CAST(count(*) AS BIGINT) AS cancelled FROM mandates WHERE status = 'CANCELLED' GROUP BY loan_id ORDER BY cancelled DESC, loan_id LIMIT 20
