-- NULL in a required column, one row per offending row and column.
SELECT DISTINCT * FROM (
    SELECT 'borrowers' AS table_name, CAST(user_id AS BIGINT) AS key_value, 'null_user_id' AS rule FROM borrowers WHERE user_id IS NULL
    UNION ALL
    SELECT 'borrowers', CAST(user_id AS BIGINT), 'null_created_at' FROM borrowers WHERE created_at IS NULL
    UNION ALL
    SELECT 'loans', CAST(loan_id AS BIGINT), 'null_user_id' FROM loans WHERE user_id IS NULL
    UNION ALL
    SELECT 'loans', CAST(loan_id AS BIGINT), 'null_loan_id' FROM loans WHERE loan_id IS NULL
    UNION ALL
    SELECT 'user_details', CAST(user_id AS BIGINT), 'null_user_id' FROM user_details WHERE user_id IS NULL
) v
