-- Loan-days whose booked money differs from the repayments received.
WITH received AS (
    SELECT loan_id, CAST(collect_at AS DATE) AS collect_date, sum(collected_amount_su) / 100 AS received
    FROM (SELECT DISTINCT ON (repayment_id) * FROM repayments WHERE status = 'SUCCESS')
    GROUP BY 1, 2
),
booked AS (
    SELECT DISTINCT ON (loan_id, collect_date) loan_id, collect_date, coalesce(collected_amount, 0) AS booked
    FROM loan_daily
),
sides AS (
    SELECT loan_id, collect_date, round(coalesce(booked, 0), 2) AS booked, round(coalesce(received, 0), 2) AS received
    FROM booked FULL JOIN received USING (loan_id, collect_date)
)
SELECT *, round(received - booked, 2) AS difference,
       CASE WHEN booked = 0 THEN 'not_booked' WHEN received = 0 THEN 'not_received' ELSE 'amount' END AS issue
FROM sides WHERE booked <> received
