-- Reminder dates from 2024-01-25 every cadence days while before the due date.
WITH d AS (
    SELECT CAST(u.user_id AS BIGINT) AS user_id, CAST(l.loan_id AS BIGINT) AS loan_id, l.due_at,
           CAST(floor((epoch_us(l.due_at) - epoch_us(TIMESTAMP '2024-01-25 00:00:00')) / 86400000000.0) AS INTEGER) AS due_in
    FROM user_details u JOIN loans l ON u.user_id = l.user_id
    WHERE l.status = 'ongoing' AND l.due_at > TIMESTAMP '2024-01-25 00:00:00'
), c AS (
    SELECT *, CASE WHEN due_in >= 60 THEN 14 WHEN due_in >= 14 THEN 7 WHEN due_in >= 7 THEN 3 ELSE 1 END AS r
    FROM d
)
SELECT DISTINCT user_id, loan_id, CAST(DATE '2024-01-25' + CAST(j * r AS INTEGER) AS DATE) AS remind_on
FROM c, generate_series(0, CAST(CAST(due_at AS DATE) - DATE '2024-01-25' AS BIGINT)) AS t(j)
WHERE DATE '2024-01-25' + CAST(j * r AS INTEGER) < CAST(due_at AS DATE)
