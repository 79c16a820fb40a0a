-- Monthly roll and recovery counts by DPD of loan-days that are observed again the next day.
WITH base AS (
    SELECT DISTINCT ON (loan_id, collect_date) loan_id, collect_date, actual_dpd
    FROM loan_daily
    WHERE loan_active_as_on_date AND is_hcb_loan_ondate = 0 AND ideal_amount IS NOT NULL
      AND collect_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
)
SELECT CAST(date_trunc('month', b.collect_date) AS DATE) AS month, b.actual_dpd, count(*) AS loan_days,
       count(*) FILTER (n.actual_dpd > b.actual_dpd) AS rolled,
       count(*) FILTER (n.actual_dpd < b.actual_dpd) AS recovered,
       count(*) FILTER (n.actual_dpd > b.actual_dpd) / count(*) AS roll_rate
FROM base b JOIN base n ON n.loan_id = b.loan_id AND n.collect_date = b.collect_date + 1
GROUP BY 1, 2
