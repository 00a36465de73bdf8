-- Default rate per client interest rate and issue year.
WITH g AS (
    SELECT b.interest_rate AS interest_rate,
           CAST(year(l.created_at) AS INTEGER) AS years,
           COUNT(*) AS n,
           COUNT(*) FILTER (WHERE l.status = 'default') AS nd
    FROM borrowers b JOIN loans l ON b.user_id = l.user_id
    GROUP BY 1, 2
)
SELECT interest_rate, years,
       CAST(n AS BIGINT) AS loan_issued,
       CAST(nd AS BIGINT) AS default_cnt,
       CASE WHEN n <> 0 THEN CAST(100 AS DOUBLE) * CAST(nd AS DOUBLE) / CAST(n AS DOUBLE) END AS default_rate
FROM g
ORDER BY interest_rate NULLS LAST, years NULLS LAST
