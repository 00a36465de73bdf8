-- E-mail addresses and phone numbers shared by two or more clients.
WITH k AS (
    SELECT 'email' AS contact_type, lower(trim(user_email)) AS contact_value, user_id FROM user_details
    UNION ALL
    SELECT 'phone', regexp_replace(phone_number, '[^0-9]', '', 'g'), user_id FROM user_details
), g AS (
    SELECT contact_type, contact_value, list_sort(list_distinct(list(user_id))) AS ids
    FROM k
    WHERE contact_value IS NOT NULL AND contact_value <> '' AND user_id IS NOT NULL
    GROUP BY contact_type, contact_value
)
SELECT contact_type, contact_value, CAST(len(ids) AS BIGINT) AS users, CAST(ids AS BIGINT[]) AS user_ids
FROM g
WHERE len(ids) >= 2
