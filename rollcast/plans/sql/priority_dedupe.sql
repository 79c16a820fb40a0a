-- One repayment per loan and day: non-AUTO first, then earliest time, then smallest id.
WITH pick AS (SELECT loan_id, CAST(collect_at AS DATE) AS collect_day, repayment_id, type, collect_at, lender_lead_flag, settlement_mis_flag,
    row_number() OVER (PARTITION BY loan_id, CAST(collect_at AS DATE) ORDER BY CASE WHEN type = 'AUTO' THEN 1 ELSE 0 END, collect_at, repayment_id) AS rn
    FROM repayments WHERE (status = 'SUCCESS' AND collected_amount_su > 0) OR ideal_amount_su > 0)
SELECT loan_id, collect_day, repayment_id, type, collect_at, lender_lead_flag, settlement_mis_flag FROM pick WHERE rn = 1
