WITH issued AS (
  SELECT loan_id, min(created_at) AS created_at, max(due_amount)::DECIMAL(18,2) AS due
  FROM loans GROUP BY loan_id HAVING min(created_at) IS NOT NULL AND max(due_amount) IS NOT NULL
), paid AS (
  SELECT DISTINCT * FROM payments WHERE paid_at IS NOT NULL AND amount IS NOT NULL
), points AS (
  SELECT i.*, n, coalesce((
    SELECT sum(p.amount::DECIMAL(18,2)) FROM paid p WHERE p.loan_id = i.loan_id AND p.paid_at <= i.created_at + to_days(n)
  ), 0) AS collected
  FROM issued i, (VALUES (30), (60), (90), (120)) h(n)
)
SELECT year(created_at)::INT AS years, month(created_at)::INT AS months, n::INT AS days_since_issue, count(*) AS loan_issued,
       sum(due)::DOUBLE AS due_amount, sum(collected)::DOUBLE AS collected_amount,
       CASE WHEN sum(due) <> 0 THEN 100.0::DOUBLE * sum(collected)::DOUBLE / sum(due)::DOUBLE END AS collected_share
FROM points
GROUP BY year(created_at), month(created_at), n
HAVING min(date_trunc('month', created_at)) + INTERVAL 1 MONTH + to_days(n) <= TIMESTAMP '2024-01-25'
