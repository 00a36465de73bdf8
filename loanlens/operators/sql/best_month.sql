-- The issue month with the largest principal; ties go to the earliest month.
SELECT * FROM (
WITH g AS (
    SELECT CAST(year(created_at) AS INTEGER) AS years,
           CAST(month(created_at) AS INTEGER) AS months,
           COUNT(*) AS n,
           SUM(TRY_CAST(loan_amount AS DECIMAL(28,10))) AS p,
           SUM(TRY_CAST(due_amount AS DECIMAL(28,10)) - TRY_CAST(loan_amount AS DECIMAL(28,10)) - TRY_CAST(tax AS DECIMAL(28,10))) AS e
    FROM loans
    GROUP BY 1, 2
), d AS (
    SELECT years, months, n,
           CAST(CAST(p AS VARCHAR) AS DOUBLE) AS p,
           CAST(CAST(e AS VARCHAR) AS DOUBLE) AS e
    FROM g
)
SELECT years, months,
       CAST(n AS BIGINT) AS loan_issued,
       p AS total_loan_amount,
       e AS expected_earning,
       CASE WHEN p <> 0 THEN CAST(100 AS DOUBLE) * e / p END AS expected_earning_rate
FROM d

) m
WHERE years IS NOT NULL AND months IS NOT NULL AND total_loan_amount IS NOT NULL
ORDER BY total_loan_amount DESC, years, months
LIMIT 1
