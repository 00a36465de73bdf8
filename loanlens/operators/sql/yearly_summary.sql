-- Loan outcomes per issue year with rounded status rates.
WITH j AS (
    SELECT CAST(year(l.created_at) AS INTEGER) AS years, l.status, TRY_CAST(l.loan_amount AS DECIMAL(28,10)) AS amt
    FROM borrowers b JOIN loans l ON b.user_id = l.user_id
), g AS (
    SELECT years,
           COUNT(*) AS n,
           COUNT(*) FILTER (WHERE status = 'default') AS nd,
           COUNT(*) FILTER (WHERE status = 'paid') AS np,
           COUNT(*) FILTER (WHERE status = 'ongoing') AS no,
           CAST(CAST(SUM(amt) AS VARCHAR) AS DOUBLE) AS a,
           CAST(CAST(SUM(CASE WHEN status = 'default' THEN amt ELSE 0 END) AS VARCHAR) AS DOUBLE) AS ad,
           CAST(CAST(SUM(CASE WHEN status = 'paid' THEN amt ELSE 0 END) AS VARCHAR) AS DOUBLE) AS ap,
           CAST(CAST(SUM(CASE WHEN status = 'ongoing' THEN amt ELSE 0 END) AS VARCHAR) AS DOUBLE) AS ao
    FROM j GROUP BY years
)
SELECT years,
       CAST(n AS BIGINT) AS loan_issued,
       CAST(nd AS BIGINT) AS default_cnt,
       CAST(np AS BIGINT) AS paid_cnt,
       CAST(no AS BIGINT) AS ongoing_cnt,
       a AS issued_amount,
       ad AS default_amount,
       ap AS paid_amount,
       ao AS ongoing_amount,
       CAST(CAST(round(TRY_CAST(CAST(100 AS DOUBLE) * CAST(nd AS DOUBLE) / CAST(n AS DOUBLE) AS DECIMAL(38,10)), 2) AS VARCHAR) AS DOUBLE) AS default_rate,
       CAST(CAST(round(TRY_CAST(CAST(100 AS DOUBLE) * CAST(np AS DOUBLE) / CAST(n AS DOUBLE) AS DECIMAL(38,10)), 2) AS VARCHAR) AS DOUBLE) AS paid_rate,
       CAST(CAST(round(TRY_CAST(CAST(100 AS DOUBLE) * CAST(no AS DOUBLE) / CAST(n AS DOUBLE) AS DECIMAL(38,10)), 2) AS VARCHAR) AS DOUBLE) AS ongoing_rate
FROM g
ORDER BY years NULLS LAST
