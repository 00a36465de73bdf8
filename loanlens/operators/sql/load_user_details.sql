-- Contact rows passing the table constraints, repeated identical rows once.
WITH d AS (SELECT DISTINCT * FROM user_details),
k AS (SELECT user_id FROM d WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1)
SELECT * FROM d
WHERE user_id IS NOT NULL
  AND coalesce(length(user_name) <= 20, true)
  AND coalesce(length(user_email) <= 20, true)
  AND coalesce(length(user_address) <= 100, true)
  AND coalesce(length(phone_number) <= 10, true)
  AND user_id NOT IN (SELECT user_id FROM k)
