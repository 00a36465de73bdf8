-- Text longer than the declared length, counted in characters.
SELECT DISTINCT * FROM (
    SELECT 'borrowers' AS table_name, CAST(user_id AS BIGINT) AS key_value, 'too_long_status' AS rule FROM borrowers WHERE length(status) > 20
    UNION ALL
    SELECT 'borrowers', CAST(user_id AS BIGINT), 'too_long_denied_reason' FROM borrowers WHERE length(denied_reason) > 200
    UNION ALL
    SELECT 'loans', CAST(loan_id AS BIGINT), 'too_long_status' FROM loans WHERE length(status) > 20
    UNION ALL
    SELECT 'user_details', CAST(user_id AS BIGINT), 'too_long_user_name' FROM user_details WHERE length(user_name) > 20
    UNION ALL
    SELECT 'user_details', CAST(user_id AS BIGINT), 'too_long_user_email' FROM user_details WHERE length(user_email) > 20
    UNION ALL
    SELECT 'user_details', CAST(user_id AS BIGINT), 'too_long_user_address' FROM user_details WHERE length(user_address) > 100
    UNION ALL
    SELECT 'user_details', CAST(user_id AS BIGINT), 'too_long_phone_number' FROM user_details WHERE length(phone_number) > 10
) v
