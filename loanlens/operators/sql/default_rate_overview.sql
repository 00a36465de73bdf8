-- Default rates of every level, each grouped from the joined rows on its own.
WITH j AS (
    SELECT CAST(year(l.created_at) AS INTEGER) AS years, CAST(month(l.created_at) AS INTEGER) AS months,
           b.batch, b.interest_rate, l.status
    FROM borrowers b JOIN loans l ON b.user_id = l.user_id
), g AS (
    SELECT 'total' AS level, NULL AS years, NULL AS months, NULL AS batch, NULL AS interest_rate,
           COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'default') AS nd
    FROM j HAVING COUNT(*) > 0
    UNION ALL
    SELECT 'interest_rate', NULL, NULL, NULL, interest_rate, COUNT(*), COUNT(*) FILTER (WHERE status = 'default')
    FROM j GROUP BY interest_rate
    UNION ALL
    SELECT 'batch', NULL, NULL, batch, NULL, COUNT(*), COUNT(*) FILTER (WHERE status = 'default')
    FROM j GROUP BY batch
    UNION ALL
    SELECT 'year', years, NULL, NULL, NULL, COUNT(*), COUNT(*) FILTER (WHERE status = 'default')
    FROM j GROUP BY years
    UNION ALL
    SELECT 'month', years, months, NULL, NULL, COUNT(*), COUNT(*) FILTER (WHERE status = 'default')
    FROM j GROUP BY years, months
    UNION ALL
    SELECT 'month_and_batch', years, months, batch, NULL, COUNT(*), COUNT(*) FILTER (WHERE status = 'default')
    FROM j GROUP BY years, months, batch
    UNION ALL
    SELECT 'rate_and_year', years, NULL, NULL, interest_rate, COUNT(*), COUNT(*) FILTER (WHERE status = 'default')
    FROM j GROUP BY interest_rate, years
)
SELECT level, years, months, batch, interest_rate, n AS loan_issued, nd AS default_cnt,
       CAST(100 AS DOUBLE) * CAST(nd AS DOUBLE) / CAST(n AS DOUBLE) AS default_rate
FROM g
