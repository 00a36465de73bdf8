-- Clients whose rows differ before and after the client requests, with old and new values.
WITH new_rows AS (SELECT * FROM {apply_client_requests}),
fresh AS (
    SELECT DISTINCT user_id, status, credit_limit, interest_rate, denied_reason, denied_at FROM new_rows
), former AS (
    SELECT DISTINCT user_id, status, credit_limit, interest_rate, denied_reason, denied_at FROM borrowers
), gone AS (
    SELECT * FROM former EXCEPT SELECT * FROM fresh
)
SELECT n.user_id, 'inserted' AS change,
       CAST(NULL AS VARCHAR) AS old_status, n.status AS new_status,
       CAST(NULL AS BIGINT) AS old_credit_limit, n.credit_limit AS new_credit_limit,
       CAST(NULL AS INTEGER) AS old_interest_rate, n.interest_rate AS new_interest_rate,
       CAST(NULL AS VARCHAR) AS old_denied_reason, n.denied_reason AS new_denied_reason,
       CAST(NULL AS TIMESTAMP) AS old_denied_at, n.denied_at AS new_denied_at
FROM fresh n WHERE n.user_id NOT IN (SELECT user_id FROM borrowers)
UNION ALL
SELECT o.user_id, 'changed', o.status, n.status, o.credit_limit, n.credit_limit, o.interest_rate, n.interest_rate,
       o.denied_reason, n.denied_reason, o.denied_at, n.denied_at
FROM gone o JOIN fresh n ON o.user_id = n.user_id
