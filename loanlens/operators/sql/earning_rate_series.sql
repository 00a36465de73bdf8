-- Monthly earning rate before November 2023 (compared as dates), profitable months flagged.
SELECT years, months,
       lpad(CAST(months AS VARCHAR), 2, '0') || '-' || lpad(CAST(years AS VARCHAR), 4, '0') AS period,
       earning_rate,
       earning_rate > 0 AS is_profitable
FROM (
WITH g AS (
    SELECT CAST(year(created_at) AS INTEGER) AS years,
           CAST(month(created_at) AS INTEGER) AS months,
           COUNT(*) AS n,
           SUM(TRY_CAST(loan_amount AS DECIMAL(28,10))) AS p,
           SUM(CASE WHEN status = 'default' THEN TRY_CAST(due_amount AS DECIMAL(28,10)) ELSE 0 END) AS d,
           SUM(TRY_CAST(amount_paid AS DECIMAL(28,10))) AS a,
           SUM(TRY_CAST(amount_paid AS DECIMAL(28,10)) - TRY_CAST(loan_amount AS DECIMAL(28,10)) - TRY_CAST(tax AS DECIMAL(28,10))) AS e
    FROM loans
    GROUP BY 1, 2
), w AS (
    SELECT *,
           CAST(CAST(p AS VARCHAR) AS DOUBLE) AS pd,
           CAST(CAST(e AS VARCHAR) AS DOUBLE) AS ed,
           lag(CAST(CAST(p AS VARCHAR) AS DOUBLE)) OVER (ORDER BY years NULLS LAST, months NULLS LAST) AS prev
    FROM g
)
SELECT years, months,
       CAST(n AS BIGINT) AS loan_issued,
       CAST(CAST(round(p, 2) AS VARCHAR) AS DOUBLE) AS total_loan_amount,
       CAST(CAST(round(d, 2) AS VARCHAR) AS DOUBLE) AS default_amount,
       CAST(CAST(round(a, 2) AS VARCHAR) AS DOUBLE) AS total_amount_paid,
       CAST(CAST(round(e, 2) AS VARCHAR) AS DOUBLE) AS total_earning,
       CAST(CAST(round(TRY_CAST(CASE WHEN pd <> 0 THEN CAST(100 AS DOUBLE) * ed / pd END AS DECIMAL(38,10)), 2) AS VARCHAR) AS DOUBLE) AS earning_rate,
       CAST(CAST(round(TRY_CAST(CASE WHEN prev <> 0 THEN CAST(100 AS DOUBLE) * (pd - prev) / prev END AS DECIMAL(38,10)), 2) AS VARCHAR) AS DOUBLE) AS growth_percentage
FROM w
) m
WHERE years IS NOT NULL AND months IS NOT NULL AND make_date(years, months, 1) < DATE '2023-11-01'
ORDER BY years, months
