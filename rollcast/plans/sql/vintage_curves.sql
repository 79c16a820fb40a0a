WITH bounds AS (SELECT min(collect_date) AS first_day, max(collect_date) AS last_day FROM loan_daily),
v AS (SELECT loan_id, loan_disbursed_date AS d, CAST(date_trunc('month', loan_disbursed_date) AS DATE) AS vintage
      FROM loans, bounds WHERE loan_disbursed_date >= first_day),
ages AS (SELECT vintage, count(*) AS loans, max(d) AS newest FROM v GROUP BY vintage),
grid AS (SELECT vintage, loans, CAST(age AS INTEGER) AS age
         FROM ages, bounds, range(1, 1000) r(age) WHERE newest + CAST(30 * age AS INTEGER) <= last_day),
hit AS (SELECT g.vintage, g.age, v.loan_id, max(l.tilldate_max_dpd) AS worst
        FROM grid g JOIN v ON v.vintage = g.vintage
        JOIN loan_daily l ON l.loan_id = v.loan_id AND l.collect_date <= v.d + 30 * g.age
        GROUP BY ALL)
SELECT g.vintage, g.age, g.loans,
       count(*) FILTER (worst >= 4) AS reached_4,
       count(*) FILTER (worst >= 15) AS reached_15,
       count(*) FILTER (worst >= 30) AS reached_30,
       count(*) FILTER (worst >= 30) / g.loans AS share_30
FROM grid g LEFT JOIN hit h ON h.vintage = g.vintage AND h.age = g.age
GROUP BY g.vintage, g.age, g.loans
