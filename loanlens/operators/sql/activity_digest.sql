-- Loans issued and paid in the 70 days before 2024-01-25 00:00:00 (strict bounds, no upper bound).
SELECT CAST(COUNT(*) FILTER (WHERE created_at > TIMESTAMP '2024-01-25 00:00:00' - INTERVAL 70 DAY) AS BIGINT) AS loan_issued,
       CAST(CAST(SUM(CASE WHEN created_at > TIMESTAMP '2024-01-25 00:00:00' - INTERVAL 70 DAY
                          THEN TRY_CAST(loan_amount AS DECIMAL(28,10)) END) AS VARCHAR) AS DOUBLE) AS total_issued_amount,
       CAST(COUNT(*) FILTER (WHERE paid_at > TIMESTAMP '2024-01-25 00:00:00' - INTERVAL 70 DAY) AS BIGINT) AS loan_paid,
       CAST(CAST(SUM(CASE WHEN paid_at > TIMESTAMP '2024-01-25 00:00:00' - INTERVAL 70 DAY
                          THEN TRY_CAST(amount_paid AS DECIMAL(28,10)) END) AS VARCHAR) AS DOUBLE) AS total_paid_amount
FROM loans
