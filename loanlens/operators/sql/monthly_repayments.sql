-- Loans paid off and cash received per calendar month of payment.
SELECT CAST(year(paid_at) AS INTEGER) AS years,
       CAST(month(paid_at) AS INTEGER) AS months,
       CAST(COUNT(*) AS BIGINT) AS loans_paid,
       CAST(CAST(SUM(TRY_CAST(amount_paid AS DECIMAL(28,10))) AS VARCHAR) AS DOUBLE) AS amount_received
FROM loans
WHERE status = 'paid' AND paid_at IS NOT NULL
GROUP BY 1, 2
ORDER BY years, months
