-- Year-on-year growth of principal, the first year at 0, years before 2024 only.
WITH g AS (
    SELECT CAST(year(created_at) AS INTEGER) AS years,
           CAST(CAST(SUM(TRY_CAST(loan_amount AS DECIMAL(28,10))) AS VARCHAR) AS DOUBLE) AS p
    FROM loans
    WHERE created_at IS NOT NULL
    GROUP BY 1
), w AS (
    SELECT years, p,
           lag(p) OVER (ORDER BY years) AS prev,
           row_number() OVER (ORDER BY years) AS rn
    FROM g
)
SELECT years,
       CAST(CAST(round(TRY_CAST(CASE WHEN rn = 1 THEN CAST(0 AS DOUBLE)
                                 WHEN prev <> 0 THEN CAST(100 AS DOUBLE) * (p - prev) / prev END
                            AS DECIMAL(38,10)), 2) AS VARCHAR) AS DOUBLE) AS growth_percentage
FROM w
WHERE years < 2024
ORDER BY years
