-- Default rate per loan issue month.
WITH g AS (
    SELECT CAST(year(l.created_at) AS INTEGER) AS years,
           CAST(month(l.created_at) AS INTEGER) AS months,
           COUNT(*) AS n,
           COUNT(*) FILTER (WHERE l.status = 'default') AS nd
    FROM borrowers b JOIN loans l ON b.user_id = l.user_id
    GROUP BY 1, 2
)
SELECT years, months,
       CAST(n AS BIGINT) AS loan_issued,
       CAST(nd AS BIGINT) AS default_cnt,
       CASE WHEN n <> 0 THEN CAST(100 AS DOUBLE) * CAST(nd AS DOUBLE) / CAST(n AS DOUBLE) END AS default_rate
FROM g
ORDER BY years NULLS LAST, months NULLS LAST
