-- Borrowers after additions and updates applied in request_seq order: an addition needs a
-- new id (not in borrowers, not added earlier); an update needs a client present at its time.
WITH a AS (
    SELECT *,
           CASE WHEN status = 'denied' THEN denied_reason END AS kept_reason,
           CASE WHEN status = 'denied' THEN TIMESTAMP '2024-01-25 00:00:00' END AS kept_at
    FROM add_requests
), u AS (
    SELECT *,
           CASE WHEN status = 'denied' THEN denied_reason END AS kept_reason,
           CASE WHEN status = 'denied' THEN TIMESTAMP '2024-01-25 00:00:00' END AS kept_at
    FROM update_requests
), added AS (
    SELECT * FROM a
    WHERE user_id IS NOT NULL
      AND user_id NOT IN (SELECT user_id FROM borrowers WHERE user_id IS NOT NULL)
      AND coalesce(length(status) <= 20, true)
      AND coalesce(length(kept_reason) <= 200, true)
      AND (credit_limit IS NULL OR TRY_CAST(round_even(credit_limit, 0) AS BIGINT) IS NOT NULL)
      AND (interest_rate IS NULL OR TRY_CAST(round_even(interest_rate, 0) AS INTEGER) IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY request_seq) = 1
), valid_updates AS (
    SELECT u.* FROM u
    WHERE u.user_id IS NOT NULL
      AND coalesce(length(u.status) <= 20, true)
      AND coalesce(length(u.kept_reason) <= 200, true)
      AND (u.credit_limit IS NULL OR TRY_CAST(round_even(u.credit_limit, 0) AS BIGINT) IS NOT NULL)
      AND (u.interest_rate IS NULL OR TRY_CAST(round_even(u.interest_rate, 0) AS INTEGER) IS NOT NULL)
      AND (u.user_id IN (SELECT user_id FROM borrowers WHERE user_id IS NOT NULL)
           OR EXISTS (SELECT 1 FROM added x WHERE x.user_id = u.user_id AND x.request_seq < u.request_seq))
), w AS (
    SELECT * FROM valid_updates QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY request_seq DESC) = 1
), base AS (
    SELECT * FROM borrowers
    UNION ALL
    SELECT CAST(user_id AS BIGINT), TIMESTAMP '2024-01-25 00:00:00', status, CAST(batch AS INTEGER),
           CAST(round_even(credit_limit, 0) AS BIGINT), CAST(round_even(interest_rate, 0) AS INTEGER),
           kept_reason, kept_at
    FROM added
)
SELECT b.user_id, b.created_at,
       CASE WHEN w.user_id IS NOT NULL THEN w.status ELSE b.status END AS status,
       b.batch,
       CASE WHEN w.user_id IS NOT NULL THEN CAST(round_even(w.credit_limit, 0) AS BIGINT) ELSE b.credit_limit END AS credit_limit,
       CASE WHEN w.user_id IS NOT NULL THEN CAST(round_even(w.interest_rate, 0) AS INTEGER) ELSE b.interest_rate END AS interest_rate,
       CASE WHEN w.user_id IS NOT NULL THEN w.kept_reason ELSE b.denied_reason END AS denied_reason,
       CASE WHEN w.user_id IS NOT NULL THEN w.kept_at ELSE b.denied_at END AS denied_at
FROM base b LEFT JOIN w ON b.user_id = w.user_id
