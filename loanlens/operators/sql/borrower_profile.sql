-- One row per client: contact presence, loans by status, principal, balances, first and last loan.
WITH c AS (
    SELECT user_id, COUNT(*) AS borrower_rows FROM borrowers GROUP BY user_id
), k AS (
    SELECT DISTINCT user_id FROM user_details
), l AS (
    SELECT user_id,
           COUNT(*) AS loans_total,
           COUNT(*) FILTER (WHERE status = 'paid') AS paid_cnt,
           COUNT(*) FILTER (WHERE status = 'default') AS default_cnt,
           COUNT(*) FILTER (WHERE status = 'ongoing') AS ongoing_cnt,
           SUM(TRY_CAST(loan_amount AS DECIMAL(28,10))) AS p,
           SUM(CASE WHEN status = 'default' THEN TRY_CAST(due_amount AS DECIMAL(28,10)) - TRY_CAST(amount_paid AS DECIMAL(28,10)) END) AS ud,
           SUM(CASE WHEN status = 'ongoing' THEN TRY_CAST(due_amount AS DECIMAL(28,10)) - TRY_CAST(amount_paid AS DECIMAL(28,10)) END) AS oo,
           MIN(created_at) AS first_loan_at,
           MAX(created_at) AS last_loan_at
    FROM loans GROUP BY user_id
)
SELECT CAST(c.user_id AS BIGINT) AS user_id,
       CAST(c.borrower_rows AS BIGINT) AS borrower_rows,
       k.user_id IS NOT NULL AS has_contact,
       CAST(COALESCE(l.loans_total, 0) AS BIGINT) AS loans_total,
       CAST(COALESCE(l.paid_cnt, 0) AS BIGINT) AS paid_cnt,
       CAST(COALESCE(l.default_cnt, 0) AS BIGINT) AS default_cnt,
       CAST(COALESCE(l.ongoing_cnt, 0) AS BIGINT) AS ongoing_cnt,
       CAST(CAST(l.p AS VARCHAR) AS DOUBLE) AS principal_total,
       CAST(CAST(l.ud AS VARCHAR) AS DOUBLE) AS unpaid_defaulted,
       CAST(CAST(l.oo AS VARCHAR) AS DOUBLE) AS outstanding_ongoing,
       l.first_loan_at,
       l.last_loan_at
FROM c LEFT JOIN k ON c.user_id = k.user_id LEFT JOIN l ON c.user_id = l.user_id
