-- Principal lent per issue year, in units of 100,000.
SELECT CAST(year(created_at) AS INTEGER) AS years,
       CAST(CAST(SUM(TRY_CAST(loan_amount AS DECIMAL(28,10))) AS VARCHAR) AS DOUBLE) / CAST(100000 AS DOUBLE) AS loan_amount_issued
FROM loans
GROUP BY 1
ORDER BY years NULLS LAST
