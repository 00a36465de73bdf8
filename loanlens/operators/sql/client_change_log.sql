-- Changes made by add and update requests applied in request_seq order, with values before and after.
WITH a AS (
    SELECT request_seq, user_id, status, credit_limit, interest_rate,
           CASE WHEN status = 'denied' THEN denied_reason END AS kept_reason, 'add' AS kind
    FROM add_requests
), u AS (
    SELECT request_seq, user_id, status, credit_limit, interest_rate,
           CASE WHEN status = 'denied' THEN denied_reason END AS kept_reason, 'update' AS kind
    FROM update_requests
), ok AS (
    SELECT * FROM (SELECT * FROM a UNION ALL SELECT * FROM u) r
    WHERE user_id IS NOT NULL
      AND coalesce(length(status) <= 20, true)
      AND coalesce(length(kept_reason) <= 200, true)
      AND (credit_limit IS NULL OR TRY_CAST(round_even(credit_limit, 0) AS BIGINT) IS NOT NULL)
      AND (interest_rate IS NULL OR TRY_CAST(round_even(interest_rate, 0) AS INTEGER) IS NOT NULL)
), added AS (
    SELECT * FROM ok
    WHERE kind = 'add' AND user_id NOT IN (SELECT user_id FROM borrowers WHERE user_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY request_seq) = 1
), updated AS (
    SELECT o.* FROM ok o
    WHERE o.kind = 'update'
      AND (o.user_id IN (SELECT user_id FROM borrowers WHERE user_id IS NOT NULL)
           OR EXISTS (SELECT 1 FROM added x WHERE x.user_id = o.user_id AND x.request_seq < o.request_seq))
), changes AS (
    SELECT *, CAST(round_even(credit_limit, 0) AS BIGINT) AS limit_after,
           CAST(round_even(interest_rate, 0) AS INTEGER) AS rate_after
    FROM (SELECT * FROM added UNION ALL SELECT * FROM updated) c
), current AS (
    SELECT user_id, min(status) AS s, min(credit_limit) AS l, min(interest_rate) AS r
    FROM borrowers GROUP BY user_id
    HAVING COUNT(DISTINCT {'s': status, 'l': credit_limit, 'r': interest_rate}) = 1
), ordered AS (
    SELECT c.*,
           lag(status) OVER w AS prev_status, lag(limit_after) OVER w AS prev_limit, lag(rate_after) OVER w AS prev_rate,
           row_number() OVER w AS n
    FROM changes c
    WINDOW w AS (PARTITION BY user_id ORDER BY request_seq)
)
SELECT CAST(o.user_id AS BIGINT) AS user_id,
       CAST(o.request_seq AS BIGINT) AS request_seq,
       CASE WHEN o.kind = 'add' THEN 'insert' ELSE 'update' END AS change,
       CASE WHEN o.kind = 'add' THEN NULL WHEN o.n > 1 THEN o.prev_status ELSE cur.s END AS status_before,
       o.status AS status_after,
       CASE WHEN o.kind = 'add' THEN NULL WHEN o.n > 1 THEN o.prev_limit ELSE cur.l END AS credit_limit_before,
       o.limit_after AS credit_limit_after,
       CASE WHEN o.kind = 'add' THEN NULL WHEN o.n > 1 THEN o.prev_rate ELSE cur.r END AS interest_rate_before,
       o.rate_after AS interest_rate_after
FROM ordered o LEFT JOIN current cur ON o.user_id = cur.user_id
