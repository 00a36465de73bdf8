-- Loans rows passing the table constraints and referring to a borrower, repeated identical rows once.
WITH d AS (SELECT DISTINCT * FROM loans),
k AS (SELECT loan_id FROM d WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING COUNT(*) > 1)
SELECT * FROM d
WHERE user_id IS NOT NULL AND loan_id IS NOT NULL
  AND coalesce(length(status) <= 20, true)
  AND loan_id NOT IN (SELECT loan_id FROM k)
  AND EXISTS (SELECT 1 FROM borrowers b WHERE b.user_id = d.user_id)
