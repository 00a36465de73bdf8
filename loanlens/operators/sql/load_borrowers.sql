-- Borrowers rows passing the table constraints, repeated identical rows once.
WITH d AS (SELECT DISTINCT * FROM borrowers),
k AS (SELECT user_id FROM d WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1)
SELECT * FROM d
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
  AND coalesce(length(status) <= 20, true)
  AND coalesce(length(denied_reason) <= 200, true)
  AND user_id NOT IN (SELECT user_id FROM k)
