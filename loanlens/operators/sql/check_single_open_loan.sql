-- Loans issued while an earlier loan of the same client was still open (brute force).
WITH d AS (
    SELECT DISTINCT * FROM loans
    WHERE created_at IS NOT NULL AND status IN ('paid', 'default', 'ongoing')
)
SELECT DISTINCT 'loans' AS table_name, CAST(l.loan_id AS BIGINT) AS key_value, 'overlapping_open_loan' AS rule
FROM d l
WHERE EXISTS (
    SELECT 1 FROM d e
    WHERE e.user_id = l.user_id
      AND (e.created_at < l.created_at OR (e.created_at = l.created_at AND e.loan_id < l.loan_id))
      AND (e.status = 'ongoing'
           OR (e.status = 'paid' AND e.paid_at > l.created_at)
           OR (e.status = 'default' AND e.due_at > l.created_at))
)
