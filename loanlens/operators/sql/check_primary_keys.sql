-- Key values on two or more rows of borrowers, loans or user_details.
SELECT DISTINCT * FROM (
    SELECT 'borrowers' AS table_name, CAST(user_id AS BIGINT) AS key_value, 'duplicate_key' AS rule
    FROM borrowers WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
    UNION ALL
    SELECT 'loans', CAST(loan_id AS BIGINT), 'duplicate_key'
    FROM loans WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING COUNT(*) > 1
    UNION ALL
    SELECT 'user_details', CAST(user_id AS BIGINT), 'duplicate_key'
    FROM user_details WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
) v
