-- Loans whose principal exceeds the credit limit of some borrowers row of the client.
SELECT DISTINCT 'loans' AS table_name, CAST(l.loan_id AS BIGINT) AS key_value, 'over_credit_limit' AS rule
FROM loans l
WHERE EXISTS (SELECT 1 FROM borrowers b WHERE b.user_id = l.user_id AND l.loan_amount > b.credit_limit)
