-- Ongoing loans due after 2024-01-25 00:00:00 with the client's name, e-mail and whole days left.
SELECT CAST(u.user_id AS BIGINT) AS user_id, u.user_name, u.user_email, l.due_amount, l.due_at,
       CAST(floor((epoch_us(l.due_at) - epoch_us(TIMESTAMP '2024-01-25 00:00:00')) / 86400000000.0) AS INTEGER) AS due_in,
       CAST(l.loan_id AS BIGINT) AS loan_id
FROM user_details u JOIN loans l ON u.user_id = l.user_id
WHERE l.status = 'ongoing' AND l.due_at > TIMESTAMP '2024-01-25 00:00:00'
