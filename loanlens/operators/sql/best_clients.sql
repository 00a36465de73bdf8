-- The ten best clients by rounded score (NULL first), ties by user_id.
SELECT * FROM (
WITH j AS (
    SELECT l.*
    FROM borrowers b JOIN loans l ON b.user_id = l.user_id
    WHERE b.status = 'approved'
), per AS (
    SELECT user_id,
           SUM(CASE WHEN status = 'paid' THEN TRY_CAST(amount_paid AS DECIMAL(28,10)) ELSE 0 END) AS paid_x,
           SUM(TRY_CAST(loan_amount AS DECIMAL(28,10))) AS principal_x,
           SUM(CASE WHEN paid_at IS NOT NULL AND created_at IS NOT NULL
                    THEN trunc((epoch_us(paid_at) - epoch_us(created_at)) / 86400000000.0) END) AS days_sum,
           COUNT(CASE WHEN paid_at IS NOT NULL AND created_at IS NOT NULL THEN 1 END) AS days_n
    FROM j GROUP BY user_id
), m AS (
    SELECT user_id, paid_x,
           CAST(CAST(paid_x AS VARCHAR) AS DOUBLE) AS paid,
           CASE WHEN principal_x <> 0
                THEN CAST(CAST(paid_x AS VARCHAR) AS DOUBLE) / CAST(CAST(principal_x AS VARCHAR) AS DOUBLE) END AS ratio,
           CAST(trunc(days_sum / days_n) AS INTEGER) AS days
    FROM per WHERE days_n > 0
), bounds AS (
    SELECT min(paid) AS plo, max(paid) AS phi, min(ratio) AS rlo, max(ratio) AS rhi,
           min(days) AS dlo, max(days) AS dhi
    FROM m
)
SELECT CAST(user_id AS BIGINT) AS user_id,
       CAST(CAST(round(paid_x, 2) AS VARCHAR) AS DOUBLE) AS total_paid_amount,
       CAST(CAST(round(TRY_CAST(ratio AS DECIMAL(38,10)), 2) AS VARCHAR) AS DOUBLE) AS repayment_ratio,
       days AS avg_return_time,
       CAST(CAST(round(TRY_CAST(
           CAST(0.5 AS DOUBLE) * (CASE WHEN phi = plo THEN CAST(0 AS DOUBLE) ELSE (paid - plo) / (phi - plo) END)
         + CAST(0.3 AS DOUBLE) * (CASE WHEN dhi = dlo THEN CAST(0 AS DOUBLE)
                                  ELSE CAST(dhi - days AS DOUBLE) / CAST(dhi - dlo AS DOUBLE) END)
         + CAST(0.2 AS DOUBLE) * (CASE WHEN rhi = rlo THEN CAST(0 AS DOUBLE) ELSE (ratio - rlo) / (rhi - rlo) END)
       AS DECIMAL(38,10)), 2) AS VARCHAR) AS DOUBLE) AS score
FROM m, bounds
) s
ORDER BY score DESC NULLS FIRST, user_id
LIMIT 10
