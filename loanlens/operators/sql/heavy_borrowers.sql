-- Clients holding at least 1% of all loans rows, with their exact count and share.
WITH c AS (SELECT user_id, COUNT(*) AS n FROM loans GROUP BY user_id),
t AS (SELECT COUNT(*) AS total FROM loans)
SELECT CAST(user_id AS BIGINT) AS user_id, CAST(n AS BIGINT) AS est_loans,
       CAST(100 AS DOUBLE) * CAST(n AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM c, t
WHERE CAST(n AS DOUBLE) >= CAST(0.01 AS DOUBLE) * CAST(total AS DOUBLE)
