-- Collectable days of the loans at 3 DPD on the cutoff, by call type of the loan's newest collections lead.
WITH spine AS (SELECT DISTINCT user_id, loan_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3),
l AS (SELECT *, right(replace(replace(phone, '+91', ''), ' ', ''), 10) AS phone10 FROM loans),
c AS (SELECT *, right(replace(replace(phone, '+91', ''), ' ', ''), 10) AS phone10 FROM leads
      WHERE product = 'COLLECTIONS' AND calling_type IS NOT NULL),
picks AS (
    SELECT l.loan_id, lower(c.calling_type) AS call_type
    FROM l JOIN c ON c.phone10 = l.phone10 AND CAST(c.updated_at AS DATE) >= l.loan_disbursed_date
      AND (l.actual_loan_end_date IS NULL OR CAST(c.created_at AS DATE) <= l.actual_loan_end_date)
    QUALIFY row_number() OVER (PARTITION BY l.loan_id ORDER BY c.updated_at DESC, c.lead_id DESC) = 1
),
days AS (
    SELECT DISTINCT d.loan_id, d.collect_date, d.actual_dpd FROM loan_daily d
    WHERE NOT EXISTS (SELECT 1 FROM loans x WHERE x.loan_id = d.loan_id AND (coalesce(x.collection_paused, false)
                      OR (x.foreclosure_status IS NOT NULL AND x.actual_loan_end_date IS NULL)))
),
counted AS (
    SELECT s.user_id, s.cutoff_date, s.cutoff_date - d.collect_date AS lag, coalesce(p.call_type, 'not_allocated') AS call_type
    FROM spine s LEFT JOIN days d ON d.loan_id = s.loan_id AND d.collect_date BETWEEN s.cutoff_date - 30 AND s.cutoff_date - 1
    LEFT JOIN picks p ON p.loan_id = s.loan_id
)
SELECT user_id, cutoff_date,
       CAST(count(*) FILTER (call_type = 'manual' AND lag BETWEEN 1 AND 7) AS BIGINT) AS manual_1_to_7_d,
       CAST(count(*) FILTER (call_type = 'manual' AND lag BETWEEN 8 AND 15) AS BIGINT) AS manual_8_to_15_d,
       CAST(count(*) FILTER (call_type = 'manual' AND lag BETWEEN 16 AND 30) AS BIGINT) AS manual_16_to_30_d,
       CAST(count(*) FILTER (call_type = 'ivr' AND lag BETWEEN 1 AND 7) AS BIGINT) AS ivr_1_to_7_d,
       CAST(count(*) FILTER (call_type = 'ivr' AND lag BETWEEN 8 AND 15) AS BIGINT) AS ivr_8_to_15_d,
       CAST(count(*) FILTER (call_type = 'ivr' AND lag BETWEEN 16 AND 30) AS BIGINT) AS ivr_16_to_30_d,
       CAST(count(*) FILTER (call_type = 'no_call' AND lag BETWEEN 1 AND 7) AS BIGINT) AS no_call_1_to_7_d,
       CAST(count(*) FILTER (call_type = 'no_call' AND lag BETWEEN 8 AND 15) AS BIGINT) AS no_call_8_to_15_d,
       CAST(count(*) FILTER (call_type = 'no_call' AND lag BETWEEN 16 AND 30) AS BIGINT) AS no_call_16_to_30_d,
       CAST(count(*) FILTER (call_type = 'not_allocated' AND lag BETWEEN 1 AND 7) AS BIGINT) AS not_allocated_1_to_7_d,
       CAST(count(*) FILTER (call_type = 'not_allocated' AND lag BETWEEN 8 AND 15) AS BIGINT) AS not_allocated_8_to_15_d,
       CAST(count(*) FILTER (call_type = 'not_allocated' AND lag BETWEEN 16 AND 30) AS BIGINT) AS not_allocated_16_to_30_d
FROM counted GROUP BY 1, 2
