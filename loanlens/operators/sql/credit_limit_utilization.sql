-- Per (client, credit limit): largest loan, loans over the limit and utilization.
WITH p AS (
    SELECT DISTINCT user_id, credit_limit FROM borrowers
)
SELECT CAST(p.user_id AS BIGINT) AS user_id,
       CAST(p.credit_limit AS BIGINT) AS credit_limit,
       MAX(l.loan_amount) AS max_principal,
       CAST(COUNT(*) FILTER (WHERE l.loan_amount > p.credit_limit) AS BIGINT) AS loans_over_limit,
       CASE WHEN p.credit_limit <> 0 THEN MAX(l.loan_amount) / CAST(p.credit_limit AS DOUBLE) END AS utilization
FROM p JOIN loans l ON l.user_id = p.user_id
GROUP BY p.user_id, p.credit_limit
