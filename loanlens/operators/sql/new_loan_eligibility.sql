WITH l AS (
  SELECT user_id, loan_id, regexp_replace(lower(status), '^\s+|\s+$', '', 'g') AS status FROM loans
), per_loan AS (
  SELECT user_id, count(*) FILTER (status = 'default') > 0 AS defaulted,
         count(*) FILTER (status = 'ongoing') > 0 AND count(*) FILTER (status IN ('paid', 'default')) = 0 AS is_open
  FROM l GROUP BY user_id, loan_id
), history AS (
  SELECT user_id, bool_or(defaulted) AS has_default, bool_or(is_open) AS has_open_loan FROM per_loan GROUP BY user_id
), clients AS (
  SELECT user_id, min(credit_limit) AS credit_limit,
         bool_and(coalesce(regexp_replace(lower(status), '^\s+|\s+$', '', 'g') = 'approved', false)) AS is_approved
  FROM borrowers GROUP BY user_id
), decided AS (
  SELECT c.user_id, is_approved, coalesce(has_default, false) AS has_default, coalesce(has_open_loan, false) AS has_open_loan, credit_limit
  FROM clients c LEFT JOIN history h ON h.user_id = c.user_id
)
SELECT user_id, is_approved, has_default, has_open_loan, is_approved AND NOT has_default AND NOT has_open_loan AS may_borrow,
       CASE WHEN is_approved AND NOT has_default AND NOT has_open_loan THEN credit_limit ELSE 0 END::BIGINT AS max_new_loan
FROM decided
