-- Denied clients per normalized denial reason.
SELECT lower(regexp_replace(regexp_replace(denied_reason, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS reason_key,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS denied_clients,
       MIN(denied_at) AS first_denied_at,
       MAX(denied_at) AS last_denied_at
FROM borrowers
WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'denied'
GROUP BY 1
ORDER BY reason_key NULLS LAST
