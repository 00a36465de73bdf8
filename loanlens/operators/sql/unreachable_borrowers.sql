-- Clients with ongoing loans not yet due whom no reminder can reach.
WITH w AS (
    SELECT user_id, COUNT(*) AS n FROM loans
    WHERE status = 'ongoing' AND due_at > TIMESTAMP '2024-01-25 00:00:00'
    GROUP BY user_id
), c AS (
    SELECT user_id, bool_or(length(regexp_replace(coalesce(user_email, ''), '^\s+|\s+$', '', 'g')) > 0) AS usable
    FROM user_details GROUP BY user_id
)
SELECT CAST(w.user_id AS BIGINT) AS user_id,
       CASE WHEN c.user_id IS NULL THEN 'no_contact_row' ELSE 'no_email' END AS reason,
       CAST(w.n AS BIGINT) AS ongoing_loans
FROM w LEFT JOIN c ON w.user_id = c.user_id
WHERE c.user_id IS NULL OR NOT c.usable
