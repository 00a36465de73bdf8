-- Money owed on ongoing loans per batch by days past due at 2024-01-25 00:00:00.
WITH current_rows AS (
    SELECT * FROM loans
    QUALIFY row_number() OVER (
        PARTITION BY loan_id
        ORDER BY COALESCE(lower(trim(status)) IN ('paid', 'default'), false) DESC,
                 COALESCE(status IN ('paid', 'default'), false) DESC,
                 amount_paid DESC NULLS LAST, user_id DESC NULLS LAST, created_at DESC NULLS LAST, due_at DESC NULLS LAST,
                 paid_at DESC NULLS LAST, status DESC NULLS LAST, loan_amount DESC NULLS LAST, tax DESC NULLS LAST,
                 due_amount DESC NULLS LAST
    ) = 1
), j AS (
    SELECT b.batch,
           l.due_at,
           TRY_CAST(l.due_amount AS DECIMAL(28,10)) - TRY_CAST(l.amount_paid AS DECIMAL(28,10)) AS bal,
           floor((epoch_us(TIMESTAMP '2024-01-25 00:00:00') - epoch_us(l.due_at)) / 86400000000.0) AS dpd,
           l.due_at < TIMESTAMP '2024-01-25 00:00:00' AS late
    FROM (SELECT DISTINCT user_id, batch FROM borrowers) b JOIN current_rows l ON b.user_id = l.user_id
    WHERE l.status = 'ongoing'
), g AS (
    SELECT batch,
           COUNT(*) AS n,
           COALESCE(SUM(CASE WHEN NOT late THEN bal END), 0) AS c0,
           COALESCE(SUM(CASE WHEN late AND dpd <= 30 THEN bal END), 0) AS c1,
           COALESCE(SUM(CASE WHEN late AND dpd > 30 AND dpd <= 60 THEN bal END), 0) AS c2,
           COALESCE(SUM(CASE WHEN late AND dpd > 60 AND dpd <= 90 THEN bal END), 0) AS c3,
           COALESCE(SUM(CASE WHEN late AND dpd > 90 THEN bal END), 0) AS c4
    FROM j GROUP BY batch
)
SELECT batch,
       CAST(n AS BIGINT) AS ongoing_cnt,
       CAST(CAST(c0 AS VARCHAR) AS DOUBLE) AS current_amount,
       CAST(CAST(c1 AS VARCHAR) AS DOUBLE) AS dpd_1_30_amount,
       CAST(CAST(c2 AS VARCHAR) AS DOUBLE) AS dpd_31_60_amount,
       CAST(CAST(c3 AS VARCHAR) AS DOUBLE) AS dpd_61_90_amount,
       CAST(CAST(c4 AS VARCHAR) AS DOUBLE) AS dpd_over_90_amount,
       CASE WHEN CAST(CAST(c0 + c1 + c2 + c3 + c4 AS VARCHAR) AS DOUBLE) <> 0
            THEN CAST(100 AS DOUBLE) * CAST(CAST(c1 + c2 + c3 + c4 AS VARCHAR) AS DOUBLE)
                 / CAST(CAST(c0 + c1 + c2 + c3 + c4 AS VARCHAR) AS DOUBLE) END AS at_risk_share
FROM g
ORDER BY batch NULLS LAST
