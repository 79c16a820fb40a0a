-- Information value of four cohort measures over eight right-closed quantile bins.
WITH base AS (SELECT DISTINCT ON (loan_id, collect_date) * FROM loan_daily
    WHERE loan_active_as_on_date AND is_hcb_loan_ondate = 0 AND ideal_amount IS NOT NULL AND collect_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'),
cohort AS (SELECT b.user_id, b.loan_id, b.collect_date AS cutoff_date, b.loan_status, b.ideal_amount AS edi, b.unpaid_amount, b.pos, b.actual_dpd, b.tilldate_max_dpd,
    CASE WHEN n.actual_dpd >= 4 THEN 1 ELSE 0 END AS target_risk_bucket_3d
    FROM base b JOIN base n ON n.loan_id = b.loan_id AND n.collect_date = b.collect_date + 1 WHERE b.actual_dpd = 3),
l AS (SELECT 'edi' AS feature, CAST(edi AS DOUBLE) AS value, target_risk_bucket_3d AS y FROM cohort
      UNION ALL SELECT 'unpaid_amount', unpaid_amount, target_risk_bucket_3d FROM cohort
      UNION ALL SELECT 'pos', pos, target_risk_bucket_3d FROM cohort
      UNION ALL SELECT 'tilldate_max_dpd', CAST(tilldate_max_dpd AS DOUBLE), target_risk_bucket_3d FROM cohort),
e AS (SELECT feature, list_sort(list_distinct(quantile_cont(value, [0, 0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875, 1.0]))) AS edges FROM l WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY feature),
tot AS (SELECT feature, count(CASE WHEN y = 1 THEN 1 END) AS P, count(CASE WHEN y <> 1 THEN 1 END) AS N FROM l GROUP BY feature),
b AS (SELECT l.feature, greatest(len(list_filter(e.edges, lambda x: x < l.value)), 1) AS bin, l.y FROM l JOIN e ON e.feature = l.feature WHERE l.value IS NOT NULL AND len(e.edges) >= 2),
pb AS (SELECT feature, bin, count(CASE WHEN y = 1 THEN 1 END) AS ev, count(CASE WHEN y <> 1 THEN 1 END) AS ne FROM b GROUP BY feature, bin),
iv AS (SELECT pb.feature, sum((CASE WHEN P > 0 THEN ev / P ELSE 0 END - CASE WHEN N > 0 THEN ne / N ELSE 0 END) * ln((CASE WHEN P > 0 THEN ev / P ELSE 0 END + 1e-8) / (CASE WHEN N > 0 THEN ne / N ELSE 0 END + 1e-8))) AS iv FROM pb JOIN tot USING (feature) GROUP BY pb.feature),
f AS (SELECT * FROM (VALUES ('edi'), ('unpaid_amount'), ('pos'), ('tilldate_max_dpd')) v(feature))
SELECT f.feature, coalesce(iv.iv, 0.0) AS iv FROM f LEFT JOIN iv USING (feature)
