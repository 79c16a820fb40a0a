-- Loan-days with every calling rule they meet; one NULL-rule row when none.
WITH d AS (SELECT DISTINCT ON (loan_id, collect_date) loan_id, collect_date, actual_dpd, risk_band FROM loan_daily),
l AS (SELECT d.*, lo.primary_language AS language FROM d LEFT JOIN loans lo USING (loan_id)),
r AS (SELECT rule_id, start_dpd, end_dpd, start_date, end_date, call_type,
   list_transform(string_split(regexp_replace(trim(risk_bucket), '^\[|\]$', '', 'g'), ','), lambda x: lower(trim(x))) AS risks,
   list_transform(string_split(regexp_replace(trim(language), '^\[|\]$', '', 'g'), ','), lambda x: lower(trim(x))) AS langs FROM calling_rules)
SELECT l.loan_id, l.collect_date, r.rule_id, r.call_type FROM l LEFT JOIN r ON l.actual_dpd BETWEEN r.start_dpd AND r.end_dpd AND l.collect_date >= r.start_date
  AND (r.end_date IS NULL OR l.collect_date <= r.end_date) AND coalesce(list_contains(r.risks, lower(trim(l.risk_band))), false) AND coalesce(list_contains(r.langs, lower(trim(l.language))), false)
