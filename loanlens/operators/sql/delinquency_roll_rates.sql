WITH terms AS (
  SELECT loan_id, min(created_at) AS created_at, max(due_at) AS due_at, max(due_amount)::DECIMAL(18,2) AS due
  FROM loans GROUP BY loan_id
), paid AS (
  SELECT DISTINCT * FROM payments WHERE paid_at IS NOT NULL AND amount IS NOT NULL
), cutoffs AS (
  SELECT unnest(generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH)) AS cutoff
), balances AS (
  SELECT t.loan_id, cutoff, any_value(due_at) AS due_at, any_value(due) - coalesce(sum(amount::DECIMAL(18,2)), 0) AS balance
  FROM terms t JOIN cutoffs ON created_at < cutoff
  LEFT JOIN paid p ON p.loan_id = t.loan_id AND p.paid_at < cutoff
  WHERE due_at IS NOT NULL AND due IS NOT NULL
  GROUP BY t.loan_id, cutoff
), book AS (
  SELECT loan_id, cutoff, balance,
         CASE WHEN cutoff < due_at + INTERVAL 1 DAY THEN 'current' WHEN cutoff < due_at + INTERVAL 31 DAY THEN '1-30'
              WHEN cutoff < due_at + INTERVAL 61 DAY THEN '31-60' WHEN cutoff < due_at + INTERVAL 91 DAY THEN '61-90'
              ELSE 'over 90' END AS bucket
  FROM balances WHERE balance > 0
)
SELECT (b.cutoff - INTERVAL 1 DAY)::DATE AS month_end, b.bucket AS from_bucket, coalesce(n.bucket, 'settled') AS to_bucket,
       count(*) AS loan_cnt, sum(b.balance)::DOUBLE AS balance,
       100.0::DOUBLE * count(*)::DOUBLE / (sum(count(*)) OVER (PARTITION BY b.cutoff, b.bucket))::DOUBLE AS loan_share
FROM book b LEFT JOIN book n ON n.loan_id = b.loan_id AND n.cutoff = b.cutoff + INTERVAL 1 MONTH
WHERE b.cutoff < TIMESTAMP '2024-01-01'
GROUP BY b.cutoff, b.bucket, coalesce(n.bucket, 'settled')
