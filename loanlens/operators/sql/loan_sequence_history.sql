-- Each borrower's loans in issue order with number, previous status and days since the previous loan.
WITH d AS (SELECT DISTINCT * FROM loans WHERE created_at IS NOT NULL)
SELECT CAST(user_id AS BIGINT) AS user_id,
       CAST(loan_id AS BIGINT) AS loan_id,
       created_at,
       status,
       CAST(row_number() OVER w AS INTEGER) AS loan_number,
       lag(status) OVER w AS previous_status,
       CAST(floor((epoch_us(created_at) - epoch_us(lag(created_at) OVER w)) / 86400000000.0) AS INTEGER) AS days_since_previous
FROM d
WINDOW w AS (PARTITION BY user_id ORDER BY created_at NULLS FIRST, loan_id NULLS FIRST, status NULLS FIRST,
             due_at NULLS FIRST, paid_at NULLS FIRST, loan_amount NULLS FIRST, tax NULLS FIRST,
             due_amount NULLS FIRST, amount_paid NULLS FIRST)
