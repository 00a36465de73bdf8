-- Loans whose due date is not 90 calendar days after the issue date.
SELECT DISTINCT 'loans' AS table_name, CAST(loan_id AS BIGINT) AS key_value, 'term_not_90_days' AS rule
FROM loans
WHERE created_at IS NOT NULL AND due_at IS NOT NULL
  AND CAST(due_at AS DATE) - CAST(created_at AS DATE) <> 90
