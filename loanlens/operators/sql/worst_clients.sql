-- The ten clients leaving the largest unpaid balance on defaulted loans.
WITH u AS (
    SELECT CAST(l.user_id AS BIGINT) AS user_id,
           CAST(CAST(SUM(TRY_CAST(l.due_amount AS DECIMAL(28,10)) - TRY_CAST(l.amount_paid AS DECIMAL(28,10))) AS VARCHAR) AS DOUBLE) AS unpaid_amount
    FROM loans l JOIN borrowers b ON b.user_id = l.user_id
    WHERE l.status = 'default'
    GROUP BY l.user_id
)
SELECT user_id, unpaid_amount FROM u
ORDER BY unpaid_amount DESC NULLS FIRST, user_id
LIMIT 10
