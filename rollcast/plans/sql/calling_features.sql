-- Per user and cutoff: collection-call allocation history from the dated calling rules over three bands,
-- and days since the last eligible and human-call day (every spine row, zero counts when none).
WITH spine AS (SELECT DISTINCT user_id, collect_date AS cutoff_date FROM loan_daily WHERE actual_dpd = 3 AND user_id IS NOT NULL AND collect_date IS NOT NULL),
d AS (SELECT DISTINCT ON (loan_id, collect_date) user_id, loan_id, collect_date, actual_dpd, risk_band, due_amount FROM loan_daily),
d2 AS (SELECT d.*, coalesce(upper(trim(risk_band)), CASE WHEN actual_dpd > 6 THEN 'H' END) AS risk FROM d
  WHERE NOT EXISTS (SELECT 1 FROM loans b WHERE b.loan_id = d.loan_id AND (coalesce(b.collection_paused, false) OR (b.foreclosure_status IS NOT NULL AND b.actual_loan_end_date IS NULL)))),
l AS (SELECT d2.*, lower(trim(lo.primary_language)) AS language FROM d2 LEFT JOIN loans lo USING (loan_id)),
r AS (SELECT rule_id, start_dpd, end_dpd, start_date, end_date, call_type, cohort_size,
   list_transform(string_split(regexp_replace(trim(risk_bucket), '^\[|\]$', '', 'g'), ','), lambda x: lower(trim(x))) AS risks,
   list_transform(string_split(regexp_replace(trim(language), '^\[|\]$', '', 'g'), ','), lambda x: lower(trim(x))) AS langs FROM calling_rules),
al AS (SELECT l.*, r.rule_id, r.call_type, r.cohort_size FROM l LEFT JOIN r ON l.actual_dpd BETWEEN r.start_dpd AND r.end_dpd AND l.collect_date >= r.start_date
  AND (r.end_date IS NULL OR l.collect_date <= r.end_date) AND coalesce(list_contains(r.risks, lower(trim(l.risk))), false) AND coalesce(list_contains(r.langs, lower(trim(l.language))), false)),
pd AS (SELECT user_id, collect_date AS day,
   max(CASE WHEN rule_id IS NOT NULL THEN 1 ELSE 0 END) AS eligible,
   max(CAST(lower(trim(call_type)) = 'bot' AS INTEGER)) AS bot, max(CAST(lower(trim(call_type)) = 'human' AS INTEGER)) AS human, max(CAST(lower(trim(call_type)) = 'ivr' AS INTEGER)) AS ivr,
   count(DISTINCT rule_id) AS rules, max(actual_dpd) AS dpd,
   max(CAST(risk = 'H' AS INTEGER)) AS risk_h, max(CAST(risk = 'M' AS INTEGER)) AS risk_m, max(CAST(risk = 'L' AS INTEGER)) AS risk_l,
   count(DISTINCT language) AS languages, count(DISTINCT loan_id) AS loans,
   max(CAST(rule_id IS NOT NULL AND risk = 'H' AS INTEGER)) AS eligible_h, max(CAST(rule_id IS NOT NULL AND risk = 'M' AS INTEGER)) AS eligible_m,
   max(CAST(rule_id IS NOT NULL AND risk = 'L' AS INTEGER)) AS eligible_l, sum(cohort_size) AS cohort_size, max(CAST(actual_dpd > 6 AS INTEGER)) AS dpd_gt_6
   FROM al GROUP BY user_id, collect_date),
dues AS (SELECT user_id, collect_date AS day, sum(due_amount) AS due FROM d2 GROUP BY user_id, collect_date),
j AS (SELECT s.user_id, s.cutoff_date, pd.*, dues.due, CAST(s.cutoff_date - pd.day AS INTEGER) AS lag FROM spine s
  JOIN pd ON pd.user_id = s.user_id AND pd.day BETWEEN s.cutoff_date - 30 AND s.cutoff_date - 1 LEFT JOIN dues ON dues.user_id = pd.user_id AND dues.day = pd.day),
a AS (SELECT user_id, cutoff_date,
  count(CASE WHEN lag BETWEEN 1 AND 7 AND eligible = 1 THEN 1 END) AS eligible_days_1_to_7_d,
  count(CASE WHEN lag BETWEEN 8 AND 15 AND eligible = 1 THEN 1 END) AS eligible_days_8_to_15_d,
  count(CASE WHEN lag BETWEEN 16 AND 30 AND eligible = 1 THEN 1 END) AS eligible_days_16_to_30_d,
  count(CASE WHEN lag BETWEEN 1 AND 7 AND bot = 1 THEN 1 END) AS bot_days_1_to_7_d,
  count(CASE WHEN lag BETWEEN 8 AND 15 AND bot = 1 THEN 1 END) AS bot_days_8_to_15_d,
  count(CASE WHEN lag BETWEEN 16 AND 30 AND bot = 1 THEN 1 END) AS bot_days_16_to_30_d,
  count(CASE WHEN lag BETWEEN 1 AND 7 AND human = 1 THEN 1 END) AS human_days_1_to_7_d,
  count(CASE WHEN lag BETWEEN 8 AND 15 AND human = 1 THEN 1 END) AS human_days_8_to_15_d,
  count(CASE WHEN lag BETWEEN 16 AND 30 AND human = 1 THEN 1 END) AS human_days_16_to_30_d,
  count(CASE WHEN lag BETWEEN 1 AND 7 AND ivr = 1 THEN 1 END) AS ivr_days_1_to_7_d,
  count(CASE WHEN lag BETWEEN 8 AND 15 AND ivr = 1 THEN 1 END) AS ivr_days_8_to_15_d,
  count(CASE WHEN lag BETWEEN 16 AND 30 AND ivr = 1 THEN 1 END) AS ivr_days_16_to_30_d,
  sum(CASE WHEN lag BETWEEN 1 AND 7 THEN rules END) AS rule_matches_1_to_7_d,
  sum(CASE WHEN lag BETWEEN 8 AND 15 THEN rules END) AS rule_matches_8_to_15_d,
  sum(CASE WHEN lag BETWEEN 16 AND 30 THEN rules END) AS rule_matches_16_to_30_d,
  count(CASE WHEN lag BETWEEN 1 AND 7 AND true THEN 1 END) AS allocated_days_1_to_7_d,
  count(CASE WHEN lag BETWEEN 8 AND 15 AND true THEN 1 END) AS allocated_days_8_to_15_d,
  count(CASE WHEN lag BETWEEN 16 AND 30 AND true THEN 1 END) AS allocated_days_16_to_30_d,
  max(CASE WHEN lag BETWEEN 1 AND 7 THEN dpd END) AS max_dpd_1_to_7_d,
  max(CASE WHEN lag BETWEEN 8 AND 15 THEN dpd END) AS max_dpd_8_to_15_d,
  max(CASE WHEN lag BETWEEN 16 AND 30 THEN dpd END) AS max_dpd_16_to_30_d,
  min(CASE WHEN lag BETWEEN 1 AND 7 THEN dpd END) AS min_dpd_1_to_7_d,
  min(CASE WHEN lag BETWEEN 8 AND 15 THEN dpd END) AS min_dpd_8_to_15_d,
  min(CASE WHEN lag BETWEEN 16 AND 30 THEN dpd END) AS min_dpd_16_to_30_d,
  avg(CASE WHEN lag BETWEEN 1 AND 7 THEN dpd END) AS avg_dpd_1_to_7_d,
  avg(CASE WHEN lag BETWEEN 8 AND 15 THEN dpd END) AS avg_dpd_8_to_15_d,
  avg(CASE WHEN lag BETWEEN 16 AND 30 THEN dpd END) AS avg_dpd_16_to_30_d,
  sum(CASE WHEN lag BETWEEN 1 AND 7 THEN due END) AS due_sum_1_to_7_d,
  sum(CASE WHEN lag BETWEEN 8 AND 15 THEN due END) AS due_sum_8_to_15_d,
  sum(CASE WHEN lag BETWEEN 16 AND 30 THEN due END) AS due_sum_16_to_30_d,
  max(CASE WHEN lag BETWEEN 1 AND 7 THEN due END) AS due_max_1_to_7_d,
  max(CASE WHEN lag BETWEEN 8 AND 15 THEN due END) AS due_max_8_to_15_d,
  max(CASE WHEN lag BETWEEN 16 AND 30 THEN due END) AS due_max_16_to_30_d,
  count(CASE WHEN lag BETWEEN 1 AND 7 AND risk_h = 1 THEN 1 END) AS risk_h_days_1_to_7_d,
  count(CASE WHEN lag BETWEEN 8 AND 15 AND risk_h = 1 THEN 1 END) AS risk_h_days_8_to_15_d,
  count(CASE WHEN lag BETWEEN 16 AND 30 AND risk_h = 1 THEN 1 END) AS risk_h_days_16_to_30_d,
  count(CASE WHEN lag BETWEEN 1 AND 7 AND risk_m = 1 THEN 1 END) AS risk_m_days_1_to_7_d,
  count(CASE WHEN lag BETWEEN 8 AND 15 AND risk_m = 1 THEN 1 END) AS risk_m_days_8_to_15_d,
  count(CASE WHEN lag BETWEEN 16 AND 30 AND risk_m = 1 THEN 1 END) AS risk_m_days_16_to_30_d,
  count(CASE WHEN lag BETWEEN 1 AND 7 AND risk_l = 1 THEN 1 END) AS risk_l_days_1_to_7_d,
  count(CASE WHEN lag BETWEEN 8 AND 15 AND risk_l = 1 THEN 1 END) AS risk_l_days_8_to_15_d,
  count(CASE WHEN lag BETWEEN 16 AND 30 AND risk_l = 1 THEN 1 END) AS risk_l_days_16_to_30_d,
  max(CASE WHEN lag BETWEEN 1 AND 7 THEN languages END) AS max_languages_1_to_7_d,
  max(CASE WHEN lag BETWEEN 8 AND 15 THEN languages END) AS max_languages_8_to_15_d,
  max(CASE WHEN lag BETWEEN 16 AND 30 THEN languages END) AS max_languages_16_to_30_d,
  max(CASE WHEN lag BETWEEN 1 AND 7 THEN loans END) AS max_loans_1_to_7_d,
  max(CASE WHEN lag BETWEEN 8 AND 15 THEN loans END) AS max_loans_8_to_15_d,
  max(CASE WHEN lag BETWEEN 16 AND 30 THEN loans END) AS max_loans_16_to_30_d,
  count(CASE WHEN lag BETWEEN 1 AND 7 AND eligible_h = 1 THEN 1 END) AS eligible_h_days_1_to_7_d,
  count(CASE WHEN lag BETWEEN 8 AND 15 AND eligible_h = 1 THEN 1 END) AS eligible_h_days_8_to_15_d,
  count(CASE WHEN lag BETWEEN 16 AND 30 AND eligible_h = 1 THEN 1 END) AS eligible_h_days_16_to_30_d,
  count(CASE WHEN lag BETWEEN 1 AND 7 AND eligible_m = 1 THEN 1 END) AS eligible_m_days_1_to_7_d,
  count(CASE WHEN lag BETWEEN 8 AND 15 AND eligible_m = 1 THEN 1 END) AS eligible_m_days_8_to_15_d,
  count(CASE WHEN lag BETWEEN 16 AND 30 AND eligible_m = 1 THEN 1 END) AS eligible_m_days_16_to_30_d,
  count(CASE WHEN lag BETWEEN 1 AND 7 AND eligible_l = 1 THEN 1 END) AS eligible_l_days_1_to_7_d,
  count(CASE WHEN lag BETWEEN 8 AND 15 AND eligible_l = 1 THEN 1 END) AS eligible_l_days_8_to_15_d,
  count(CASE WHEN lag BETWEEN 16 AND 30 AND eligible_l = 1 THEN 1 END) AS eligible_l_days_16_to_30_d,
  sum(CASE WHEN lag BETWEEN 1 AND 7 THEN cohort_size END) AS cohort_size_sum_1_to_7_d,
  sum(CASE WHEN lag BETWEEN 8 AND 15 THEN cohort_size END) AS cohort_size_sum_8_to_15_d,
  sum(CASE WHEN lag BETWEEN 16 AND 30 THEN cohort_size END) AS cohort_size_sum_16_to_30_d,
  max(CASE WHEN lag BETWEEN 1 AND 7 THEN rules END) AS max_rules_1_to_7_d,
  max(CASE WHEN lag BETWEEN 8 AND 15 THEN rules END) AS max_rules_8_to_15_d,
  max(CASE WHEN lag BETWEEN 16 AND 30 THEN rules END) AS max_rules_16_to_30_d,
  count(CASE WHEN lag BETWEEN 1 AND 7 AND dpd_gt_6 = 1 THEN 1 END) AS days_dpd_gt_6_1_to_7_d,
  count(CASE WHEN lag BETWEEN 8 AND 15 AND dpd_gt_6 = 1 THEN 1 END) AS days_dpd_gt_6_8_to_15_d,
  count(CASE WHEN lag BETWEEN 16 AND 30 AND dpd_gt_6 = 1 THEN 1 END) AS days_dpd_gt_6_16_to_30_d,
  min(CASE WHEN eligible = 1 THEN lag END) AS days_since_last_eligible,
  min(CASE WHEN human = 1 THEN lag END) AS days_since_last_human_call
  FROM j GROUP BY user_id, cutoff_date)
SELECT s.user_id, s.cutoff_date,
  CAST(coalesce(a.eligible_days_1_to_7_d, 0) AS BIGINT) AS eligible_days_1_to_7_d,
  CAST(coalesce(a.eligible_days_8_to_15_d, 0) AS BIGINT) AS eligible_days_8_to_15_d,
  CAST(coalesce(a.eligible_days_16_to_30_d, 0) AS BIGINT) AS eligible_days_16_to_30_d,
  CAST(coalesce(a.bot_days_1_to_7_d, 0) AS BIGINT) AS bot_days_1_to_7_d,
  CAST(coalesce(a.bot_days_8_to_15_d, 0) AS BIGINT) AS bot_days_8_to_15_d,
  CAST(coalesce(a.bot_days_16_to_30_d, 0) AS BIGINT) AS bot_days_16_to_30_d,
  CAST(coalesce(a.human_days_1_to_7_d, 0) AS BIGINT) AS human_days_1_to_7_d,
  CAST(coalesce(a.human_days_8_to_15_d, 0) AS BIGINT) AS human_days_8_to_15_d,
  CAST(coalesce(a.human_days_16_to_30_d, 0) AS BIGINT) AS human_days_16_to_30_d,
  CAST(coalesce(a.ivr_days_1_to_7_d, 0) AS BIGINT) AS ivr_days_1_to_7_d,
  CAST(coalesce(a.ivr_days_8_to_15_d, 0) AS BIGINT) AS ivr_days_8_to_15_d,
  CAST(coalesce(a.ivr_days_16_to_30_d, 0) AS BIGINT) AS ivr_days_16_to_30_d,
  CAST(coalesce(a.rule_matches_1_to_7_d, 0) AS BIGINT) AS rule_matches_1_to_7_d,
  CAST(coalesce(a.rule_matches_8_to_15_d, 0) AS BIGINT) AS rule_matches_8_to_15_d,
  CAST(coalesce(a.rule_matches_16_to_30_d, 0) AS BIGINT) AS rule_matches_16_to_30_d,
  CAST(coalesce(a.allocated_days_1_to_7_d, 0) AS BIGINT) AS allocated_days_1_to_7_d,
  CAST(coalesce(a.allocated_days_8_to_15_d, 0) AS BIGINT) AS allocated_days_8_to_15_d,
  CAST(coalesce(a.allocated_days_16_to_30_d, 0) AS BIGINT) AS allocated_days_16_to_30_d,
  a.max_dpd_1_to_7_d,
  a.max_dpd_8_to_15_d,
  a.max_dpd_16_to_30_d,
  a.min_dpd_1_to_7_d,
  a.min_dpd_8_to_15_d,
  a.min_dpd_16_to_30_d,
  a.avg_dpd_1_to_7_d,
  a.avg_dpd_8_to_15_d,
  a.avg_dpd_16_to_30_d,
  CAST(coalesce(a.due_sum_1_to_7_d, 0.0) AS DOUBLE) AS due_sum_1_to_7_d,
  CAST(coalesce(a.due_sum_8_to_15_d, 0.0) AS DOUBLE) AS due_sum_8_to_15_d,
  CAST(coalesce(a.due_sum_16_to_30_d, 0.0) AS DOUBLE) AS due_sum_16_to_30_d,
  a.due_max_1_to_7_d,
  a.due_max_8_to_15_d,
  a.due_max_16_to_30_d,
  CAST(coalesce(a.risk_h_days_1_to_7_d, 0) AS BIGINT) AS risk_h_days_1_to_7_d,
  CAST(coalesce(a.risk_h_days_8_to_15_d, 0) AS BIGINT) AS risk_h_days_8_to_15_d,
  CAST(coalesce(a.risk_h_days_16_to_30_d, 0) AS BIGINT) AS risk_h_days_16_to_30_d,
  CAST(coalesce(a.risk_m_days_1_to_7_d, 0) AS BIGINT) AS risk_m_days_1_to_7_d,
  CAST(coalesce(a.risk_m_days_8_to_15_d, 0) AS BIGINT) AS risk_m_days_8_to_15_d,
  CAST(coalesce(a.risk_m_days_16_to_30_d, 0) AS BIGINT) AS risk_m_days_16_to_30_d,
  CAST(coalesce(a.risk_l_days_1_to_7_d, 0) AS BIGINT) AS risk_l_days_1_to_7_d,
  CAST(coalesce(a.risk_l_days_8_to_15_d, 0) AS BIGINT) AS risk_l_days_8_to_15_d,
  CAST(coalesce(a.risk_l_days_16_to_30_d, 0) AS BIGINT) AS risk_l_days_16_to_30_d,
  a.max_languages_1_to_7_d,
  a.max_languages_8_to_15_d,
  a.max_languages_16_to_30_d,
  a.max_loans_1_to_7_d,
  a.max_loans_8_to_15_d,
  a.max_loans_16_to_30_d,
  CAST(coalesce(a.eligible_h_days_1_to_7_d, 0) AS BIGINT) AS eligible_h_days_1_to_7_d,
  CAST(coalesce(a.eligible_h_days_8_to_15_d, 0) AS BIGINT) AS eligible_h_days_8_to_15_d,
  CAST(coalesce(a.eligible_h_days_16_to_30_d, 0) AS BIGINT) AS eligible_h_days_16_to_30_d,
  CAST(coalesce(a.eligible_m_days_1_to_7_d, 0) AS BIGINT) AS eligible_m_days_1_to_7_d,
  CAST(coalesce(a.eligible_m_days_8_to_15_d, 0) AS BIGINT) AS eligible_m_days_8_to_15_d,
  CAST(coalesce(a.eligible_m_days_16_to_30_d, 0) AS BIGINT) AS eligible_m_days_16_to_30_d,
  CAST(coalesce(a.eligible_l_days_1_to_7_d, 0) AS BIGINT) AS eligible_l_days_1_to_7_d,
  CAST(coalesce(a.eligible_l_days_8_to_15_d, 0) AS BIGINT) AS eligible_l_days_8_to_15_d,
  CAST(coalesce(a.eligible_l_days_16_to_30_d, 0) AS BIGINT) AS eligible_l_days_16_to_30_d,
  CAST(coalesce(a.cohort_size_sum_1_to_7_d, 0.0) AS DOUBLE) AS cohort_size_sum_1_to_7_d,
  CAST(coalesce(a.cohort_size_sum_8_to_15_d, 0.0) AS DOUBLE) AS cohort_size_sum_8_to_15_d,
  CAST(coalesce(a.cohort_size_sum_16_to_30_d, 0.0) AS DOUBLE) AS cohort_size_sum_16_to_30_d,
  a.max_rules_1_to_7_d,
  a.max_rules_8_to_15_d,
  a.max_rules_16_to_30_d,
  CAST(coalesce(a.days_dpd_gt_6_1_to_7_d, 0) AS BIGINT) AS days_dpd_gt_6_1_to_7_d,
  CAST(coalesce(a.days_dpd_gt_6_8_to_15_d, 0) AS BIGINT) AS days_dpd_gt_6_8_to_15_d,
  CAST(coalesce(a.days_dpd_gt_6_16_to_30_d, 0) AS BIGINT) AS days_dpd_gt_6_16_to_30_d,
  a.days_since_last_eligible,
  a.days_since_last_human_call
FROM spine s LEFT JOIN a ON a.user_id = s.user_id AND a.cutoff_date = s.cutoff_date
