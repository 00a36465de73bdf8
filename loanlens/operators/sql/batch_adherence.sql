-- Loan outcomes per client batch over borrowers joined to loans.
WITH j AS (
    SELECT b.batch, l.status, TRY_CAST(l.loan_amount AS DECIMAL(28,10)) AS amt
    FROM borrowers b JOIN loans l ON b.user_id = l.user_id
), g AS (
    SELECT batch,
           COUNT(*) AS n,
           COUNT(*) FILTER (WHERE status = 'default') AS nd,
           COUNT(*) FILTER (WHERE status = 'paid') AS np,
           COUNT(*) FILTER (WHERE status = 'ongoing') AS no,
           CAST(CAST(SUM(amt) AS VARCHAR) AS DOUBLE) AS a,
           CAST(CAST(SUM(CASE WHEN status = 'default' THEN amt ELSE 0 END) AS VARCHAR) AS DOUBLE) AS ad,
           CAST(CAST(SUM(CASE WHEN status = 'paid' THEN amt ELSE 0 END) AS VARCHAR) AS DOUBLE) AS ap,
           CAST(CAST(SUM(CASE WHEN status = 'ongoing' THEN amt ELSE 0 END) AS VARCHAR) AS DOUBLE) AS ao
    FROM j GROUP BY batch
)
SELECT batch,
       CAST(n AS BIGINT) AS loan_issued,
       CAST(nd AS BIGINT) AS default_cnt,
       CAST(np AS BIGINT) AS paid_cnt,
       CAST(no AS BIGINT) AS ongoing_cnt,
       a AS issued_amount,
       ad AS default_amount,
       ap AS paid_amount,
       ao AS ongoing_amount,
       CASE WHEN a <> 0 THEN CAST(100 AS DOUBLE) * ad / a END AS default_rate_amount,
       CASE WHEN a <> 0 THEN CAST(100 AS DOUBLE) * ap / a END AS paid_rate_amount,
       CASE WHEN a <> 0 THEN CAST(100 AS DOUBLE) * ao / a END AS ongoing_rate_amount,
       CASE WHEN n <> 0 THEN CAST(100 AS DOUBLE) * CAST(nd AS DOUBLE) / CAST(n AS DOUBLE) END AS default_rate,
       CASE WHEN n <> 0 THEN CAST(100 AS DOUBLE) * CAST(np AS DOUBLE) / CAST(n AS DOUBLE) END AS paid_rate,
       CASE WHEN n <> 0 THEN CAST(100 AS DOUBLE) * CAST(no AS DOUBLE) / CAST(n AS DOUBLE) END AS ongoing_rate
FROM g
ORDER BY batch NULLS LAST
