-- Snapshot columns in compact types (values unchanged up to float rounding).
SELECT loan_id, CAST(actual_dpd AS SMALLINT) AS actual_dpd, CAST(is_hcb_loan_ondate AS TINYINT) AS is_hcb_loan_ondate, CAST(CAST(due_amount AS FLOAT) AS DOUBLE) AS due_amount FROM loan_daily
