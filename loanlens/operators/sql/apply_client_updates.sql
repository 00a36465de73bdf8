-- Borrowers with the last valid update request per known client applied.
WITH r AS (
    SELECT *,
           CASE WHEN status = 'denied' THEN denied_reason END AS kept_reason,
           CASE WHEN status = 'denied' THEN TIMESTAMP '2024-01-25 00:00:00' END AS kept_at
    FROM update_requests
), v AS (
    SELECT * FROM r
    WHERE user_id IS NOT NULL
      AND user_id IN (SELECT user_id FROM borrowers WHERE user_id IS NOT NULL)
      AND coalesce(length(status) <= 20, true)
      AND coalesce(length(kept_reason) <= 200, true)
      AND (credit_limit IS NULL OR TRY_CAST(round_even(credit_limit, 0) AS BIGINT) IS NOT NULL)
      AND (interest_rate IS NULL OR TRY_CAST(round_even(interest_rate, 0) AS INTEGER) IS NOT NULL)
), w AS (
    SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY request_seq DESC) = 1
)
SELECT b.user_id, b.created_at,
       CASE WHEN w.user_id IS NOT NULL THEN w.status ELSE b.status END AS status,
       b.batch,
       CASE WHEN w.user_id IS NOT NULL THEN CAST(round_even(w.credit_limit, 0) AS BIGINT) ELSE b.credit_limit END AS credit_limit,
       CASE WHEN w.user_id IS NOT NULL THEN CAST(round_even(w.interest_rate, 0) AS INTEGER) ELSE b.interest_rate END AS interest_rate,
       CASE WHEN w.user_id IS NOT NULL THEN w.kept_reason ELSE b.denied_reason END AS denied_reason,
       CASE WHEN w.user_id IS NOT NULL THEN w.kept_at ELSE b.denied_at END AS denied_at
FROM borrowers b LEFT JOIN w ON b.user_id = w.user_id
