-- Share of settled loans followed by a new loan of the client within 30, 60 and 90 days, per batch (brute force).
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
), d AS (SELECT * FROM current_rows WHERE created_at IS NOT NULL),
s AS (
    SELECT user_id, loan_id, paid_at,
           (SELECT min(n.created_at) FROM d n WHERE n.user_id = p.user_id AND n.created_at > p.paid_at) AS next_at
    FROM d p
    WHERE status = 'paid' AND paid_at <= TIMESTAMP '2024-01-25 00:00:00' - INTERVAL 90 DAY
), g AS (
    SELECT b.batch,
           COUNT(*) AS n,
           COUNT(*) FILTER (WHERE next_at IS NOT NULL AND floor((epoch_us(next_at) - epoch_us(paid_at)) / 86400000000.0) < 30) AS r30,
           COUNT(*) FILTER (WHERE next_at IS NOT NULL AND floor((epoch_us(next_at) - epoch_us(paid_at)) / 86400000000.0) < 60) AS r60,
           COUNT(*) FILTER (WHERE next_at IS NOT NULL AND floor((epoch_us(next_at) - epoch_us(paid_at)) / 86400000000.0) < 90) AS r90
    FROM (SELECT DISTINCT user_id, batch FROM borrowers) b JOIN s ON b.user_id = s.user_id
    GROUP BY b.batch
)
SELECT batch,
       CAST(n AS BIGINT) AS settled_loans,
       CASE WHEN n <> 0 THEN CAST(100 AS DOUBLE) * CAST(r30 AS DOUBLE) / CAST(n AS DOUBLE) END AS repeat_30d_share,
       CASE WHEN n <> 0 THEN CAST(100 AS DOUBLE) * CAST(r60 AS DOUBLE) / CAST(n AS DOUBLE) END AS repeat_60d_share,
       CASE WHEN n <> 0 THEN CAST(100 AS DOUBLE) * CAST(r90 AS DOUBLE) / CAST(n AS DOUBLE) END AS repeat_90d_share
FROM g
ORDER BY batch NULLS LAST
