-- Borrowers plus one row per accepted add request (the lowest request_seq per new id).
WITH r AS (
    SELECT *,
           CASE WHEN status = 'denied' THEN denied_reason END AS kept_reason,
           CASE WHEN status = 'denied' THEN TIMESTAMP '2024-01-25 00:00:00' END AS kept_at
    FROM add_requests
), v AS (
    SELECT * FROM r
    WHERE user_id IS NOT NULL
      AND user_id NOT IN (SELECT user_id FROM borrowers WHERE user_id IS NOT NULL)
      AND coalesce(length(status) <= 20, true)
      AND coalesce(length(kept_reason) <= 200, true)
      AND (credit_limit IS NULL OR TRY_CAST(round_even(credit_limit, 0) AS BIGINT) IS NOT NULL)
      AND (interest_rate IS NULL OR TRY_CAST(round_even(interest_rate, 0) AS INTEGER) IS NOT NULL)
), w AS (
    SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY request_seq) = 1
)
SELECT * FROM borrowers
UNION ALL
SELECT CAST(user_id AS BIGINT), TIMESTAMP '2024-01-25 00:00:00', status, CAST(batch AS INTEGER),
       CAST(round_even(credit_limit, 0) AS BIGINT), CAST(round_even(interest_rate, 0) AS INTEGER),
       kept_reason, kept_at
FROM w
