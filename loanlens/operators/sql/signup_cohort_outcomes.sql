-- Per sign-up month: clients, clients who borrowed, loans issued and their default rate.
WITH per AS (
    SELECT user_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'default') AS d
    FROM loans GROUP BY user_id
), j AS (
    SELECT CAST(year(b.created_at) AS INTEGER) AS cohort_year,
           CAST(month(b.created_at) AS INTEGER) AS cohort_month,
           b.user_id, per.n, per.d
    FROM borrowers b LEFT JOIN per ON b.user_id = per.user_id
), g AS (
    SELECT cohort_year, cohort_month,
           COUNT(DISTINCT user_id) AS clients,
           COUNT(DISTINCT CASE WHEN n > 0 THEN user_id END) AS borrowing_clients,
           COALESCE(SUM(n), 0) AS loan_issued,
           COALESCE(SUM(d), 0) AS default_cnt
    FROM j GROUP BY 1, 2
)
SELECT cohort_year, cohort_month,
       CAST(clients AS BIGINT) AS clients,
       CAST(borrowing_clients AS BIGINT) AS borrowing_clients,
       CAST(loan_issued AS BIGINT) AS loan_issued,
       CAST(default_cnt AS BIGINT) AS default_cnt,
       CASE WHEN loan_issued <> 0 THEN CAST(100 AS DOUBLE) * CAST(default_cnt AS DOUBLE) / CAST(loan_issued AS DOUBLE) END AS default_rate
FROM g
ORDER BY cohort_year NULLS LAST, cohort_month NULLS LAST
