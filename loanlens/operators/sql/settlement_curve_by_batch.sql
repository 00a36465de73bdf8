-- Share of matured loans (issued 90+ days before 2024-01-25) settled within each day 0..90, per batch.
WITH m AS (
    SELECT b.batch,
           CASE WHEN l.status = 'paid' AND l.paid_at IS NOT NULL
                THEN floor((epoch_us(l.paid_at) - epoch_us(l.created_at)) / 86400000000.0) END AS w
    FROM borrowers b JOIN loans l ON b.user_id = l.user_id
    WHERE l.created_at <= TIMESTAMP '2024-01-25 00:00:00' - INTERVAL 90 DAY
), d AS (
    SELECT CAST(range AS INTEGER) AS days_from_issue FROM range(0, 91)
)
SELECT m.batch,
       d.days_from_issue,
       CAST(COUNT(*) AS BIGINT) AS matured_loans,
       CAST(100 AS DOUBLE) * CAST(COUNT(*) FILTER (WHERE m.w <= d.days_from_issue) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS settled_share
FROM m CROSS JOIN d
GROUP BY m.batch, d.days_from_issue
ORDER BY m.batch NULLS LAST, d.days_from_issue
