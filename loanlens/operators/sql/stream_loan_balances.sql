-- Valid payments per loan, repeated rows once, against the largest due amount of the loan's rows.
WITH p AS (SELECT DISTINCT * FROM payments WHERE paid_at IS NOT NULL AND amount IS NOT NULL),
l AS (SELECT loan_id, max(due_amount) AS due FROM loans GROUP BY loan_id),
t AS (
  SELECT loan_id, count(*) AS payment_cnt, sum(amount::DECIMAL(28,10)) AS paid, max(paid_at) AS last_paid_at
  FROM p GROUP BY loan_id
)
SELECT t.loan_id, payment_cnt, round(paid, 2)::DOUBLE AS paid_total, last_paid_at,
  round(due::DECIMAL(28,10) - paid, 2)::DOUBLE AS balance
FROM t JOIN l ON l.loan_id = t.loan_id
