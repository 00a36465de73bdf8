-- Cash lent (principal by issue day) and received (paid loans by settlement day) per day.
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
), lent AS (
    SELECT CAST(created_at AS DATE) AS day, COUNT(*) AS n, SUM(TRY_CAST(loan_amount AS DECIMAL(28,10))) AS a
    FROM current_rows WHERE created_at IS NOT NULL GROUP BY 1
), received AS (
    SELECT CAST(paid_at AS DATE) AS day, COUNT(*) AS n, SUM(TRY_CAST(amount_paid AS DECIMAL(28,10))) AS a
    FROM current_rows WHERE status = 'paid' AND paid_at IS NOT NULL GROUP BY 1
)
SELECT COALESCE(l.day, r.day) AS day,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS loans_issued,
       CAST(CAST(COALESCE(l.a, 0) AS VARCHAR) AS DOUBLE) AS amount_lent,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS loans_paid,
       CAST(CAST(COALESCE(r.a, 0) AS VARCHAR) AS DOUBLE) AS amount_received,
       CAST(CAST(COALESCE(r.a, 0) - COALESCE(l.a, 0) AS VARCHAR) AS DOUBLE) AS net_flow
FROM lent l FULL OUTER JOIN received r ON l.day = r.day
ORDER BY day
