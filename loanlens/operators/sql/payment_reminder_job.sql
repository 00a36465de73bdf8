-- One reminder message per due loan, with its cadence; identical messages once.
WITH d AS (
    SELECT CAST(u.user_id AS BIGINT) AS user_id, u.user_name, u.user_email, l.due_amount, l.due_at,
           CAST(floor((epoch_us(l.due_at) - epoch_us(TIMESTAMP '2024-01-25 00:00:00')) / 86400000000.0) AS INTEGER) AS due_in,
           CAST(l.loan_id AS BIGINT) AS loan_id
    FROM user_details u JOIN loans l ON u.user_id = l.user_id
    WHERE l.status = 'ongoing' AND l.due_at > TIMESTAMP '2024-01-25 00:00:00'
)
SELECT DISTINCT 'reminder/2024-01-25/' || CAST(loan_id AS VARCHAR) AS message_key,
       user_email AS recipient,
       'Loan payment reminder' AS subject,
       'Hello ' || coalesce(user_name, 'n/a') || ', your loan payment of '
           || coalesce(CAST(CAST(round(TRY_CAST(due_amount AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR), 'n/a')
           || ' is due on ' || coalesce(strftime(due_at, '%Y-%m-%d'), 'n/a') || '.' AS body,
       CAST([] AS VARCHAR[]) AS attachments,
       user_id, loan_id, due_in,
       CAST(CASE WHEN due_in >= 60 THEN 14 WHEN due_in >= 14 THEN 7 WHEN due_in >= 7 THEN 3 ELSE 1 END AS INTEGER) AS reminder_every_days
FROM d
