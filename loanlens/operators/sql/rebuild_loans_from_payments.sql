-- Every loan as its payments tell: settled from the first payment time after which no later total is short.
WITH p AS (
    SELECT loan_id, paid_at, CAST(amount AS DECIMAL(28, 10)) AS amount
    FROM (SELECT DISTINCT * FROM payments) WHERE paid_at IS NOT NULL AND amount IS NOT NULL
), t AS (
    SELECT loan_id, paid_at,
           SUM(amount) OVER (PARTITION BY loan_id ORDER BY paid_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
    FROM p
), l AS (
    SELECT loan_id, round(MAX(CAST(due_amount AS DECIMAL(28, 10))), 2) AS due,
           bool_or(coalesce(regexp_matches(status, '^\s*default\s*$', 'i'), false)) AS defaulted
    FROM loans GROUP BY loan_id
), s AS (
    SELECT l.*, round(coalesce((SELECT SUM(amount) FROM p WHERE p.loan_id = l.loan_id), 0), 2) AS received,
           (SELECT MAX(paid_at) FROM t WHERE t.loan_id = l.loan_id AND round(t.total, 2) < l.due) AS last_short
    FROM l
)
SELECT loan_id,
       CASE WHEN received >= due THEN 'paid' WHEN defaulted THEN 'default' ELSE 'ongoing' END AS status,
       CAST(due AS DOUBLE) AS due_amount, CAST(received AS DOUBLE) AS amount_paid,
       CASE WHEN received >= due THEN (
           SELECT MIN(paid_at) FROM p WHERE p.loan_id = s.loan_id AND (s.last_short IS NULL OR p.paid_at > s.last_short)
       ) END AS paid_at
FROM s
