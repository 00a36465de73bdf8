-- Loans still ongoing at or after their due time, with whole days overdue and balance.
SELECT CAST(user_id AS BIGINT) AS user_id, CAST(loan_id AS BIGINT) AS loan_id, due_at,
       CAST(floor((epoch_us(TIMESTAMP '2024-01-25 00:00:00') - epoch_us(due_at)) / 86400000000.0) AS INTEGER) AS days_overdue,
       due_amount - amount_paid AS balance
FROM loans
WHERE status = 'ongoing' AND due_at <= TIMESTAMP '2024-01-25 00:00:00'
