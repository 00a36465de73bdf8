-- Loans issued after the client's denial, or on or after an earlier default's due time (brute force).
SELECT DISTINCT * FROM (
    SELECT 'loans' AS table_name, CAST(l.loan_id AS BIGINT) AS key_value, 'issued_after_denial' AS rule
    FROM loans l
    WHERE l.created_at IS NOT NULL
      AND EXISTS (SELECT 1 FROM borrowers b
                  WHERE b.user_id = l.user_id AND b.denied_at IS NOT NULL AND l.created_at > b.denied_at)
    UNION ALL
    SELECT 'loans', CAST(l.loan_id AS BIGINT), 'issued_after_default'
    FROM loans l
    WHERE l.created_at IS NOT NULL
      AND EXISTS (SELECT 1 FROM loans e
                  WHERE e.user_id = l.user_id AND e.created_at IS NOT NULL
                    AND (e.created_at < l.created_at OR (e.created_at = l.created_at AND e.loan_id < l.loan_id))
                    AND e.status = 'default' AND e.due_at <= l.created_at)
) v
