-- Money owed on ongoing loans per batch, split into not yet due and overdue at 2024-01-25.
SELECT b.batch,
       CAST(COUNT(*) AS BIGINT) AS ongoing_cnt,
       COALESCE(CAST(CAST(SUM(CASE WHEN l.due_at > TIMESTAMP '2024-01-25 00:00:00'
                          THEN TRY_CAST(l.due_amount AS DECIMAL(28,10)) - TRY_CAST(l.amount_paid AS DECIMAL(28,10)) END) AS VARCHAR) AS DOUBLE), 0) AS outstanding_amount,
       COALESCE(CAST(CAST(SUM(CASE WHEN l.due_at <= TIMESTAMP '2024-01-25 00:00:00'
                          THEN TRY_CAST(l.due_amount AS DECIMAL(28,10)) - TRY_CAST(l.amount_paid AS DECIMAL(28,10)) END) AS VARCHAR) AS DOUBLE), 0) AS overdue_amount
FROM borrowers b JOIN loans l ON b.user_id = l.user_id
WHERE l.status = 'ongoing'
GROUP BY b.batch
ORDER BY b.batch NULLS LAST
