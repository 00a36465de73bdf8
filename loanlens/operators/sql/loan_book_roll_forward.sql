-- The loan book per month, each balance summed anew over all movements up to its month.
WITH l AS (
    SELECT loan_id, MIN(created_at) AS created_at, MAX(CAST(due_amount AS DECIMAL(28, 10))) AS due
    FROM loans GROUP BY loan_id HAVING MIN(created_at) IS NOT NULL AND MAX(due_amount) IS NOT NULL
), m AS (
    SELECT date_trunc('month', created_at) AS month, due AS issued, 0 AS paid FROM l
    UNION ALL
    SELECT date_trunc('month', greatest(p.paid_at, l.created_at)), 0, CAST(p.amount AS DECIMAL(28, 10))
    FROM (SELECT DISTINCT * FROM payments) p JOIN l USING (loan_id) WHERE p.paid_at IS NOT NULL AND p.amount IS NOT NULL
), c AS (
    SELECT unnest(generate_series((SELECT MIN(date_trunc('month', created_at)) FROM l)::TIMESTAMP, TIMESTAMP '2023-12-01', INTERVAL 1 MONTH)) AS month
)
SELECT CAST(year(c.month) AS INTEGER) AS years, CAST(month(c.month) AS INTEGER) AS months,
       CAST(round(coalesce(SUM(m.issued - m.paid) FILTER (WHERE m.month < c.month), 0), 2) AS DOUBLE) AS opening_balance,
       CAST(round(coalesce(SUM(m.issued) FILTER (WHERE m.month = c.month), 0), 2) AS DOUBLE) AS issued_amount,
       CAST(round(coalesce(SUM(m.paid) FILTER (WHERE m.month = c.month AND m.paid > 0), 0), 2) AS DOUBLE) AS received_amount,
       CAST(round(coalesce(-SUM(m.paid) FILTER (WHERE m.month = c.month AND m.paid < 0), 0), 2) AS DOUBLE) AS reversed_amount,
       CAST(round(coalesce(SUM(m.issued - m.paid), 0), 2) AS DOUBLE) AS closing_balance
FROM c LEFT JOIN m ON m.month <= c.month
GROUP BY c.month
