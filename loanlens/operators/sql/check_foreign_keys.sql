-- Loans whose user_id matches no borrowers row.
SELECT DISTINCT 'loans' AS table_name, CAST(l.loan_id AS BIGINT) AS key_value, 'no_borrower' AS rule
FROM loans l
WHERE l.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM borrowers b WHERE b.user_id = l.user_id)
