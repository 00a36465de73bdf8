-- How early or late clients settle, and what they paid, per interest rate; both figures rounded half away from zero.
SELECT b.interest_rate,
       COUNT(*) AS paid_cnt,
       COUNT(*) FILTER (WHERE l.paid_at > l.due_at) AS late_cnt,
       CAST(round(CAST(avg((epoch_us(l.due_at) - epoch_us(l.paid_at)) // 86400000000) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_days_early,
       CAST(round(SUM(CAST(l.amount_paid AS DECIMAL(28, 10))), 2) AS DOUBLE) AS paid_amount
FROM borrowers b JOIN loans l ON b.user_id = l.user_id
WHERE l.status = 'paid' AND l.paid_at IS NOT NULL AND l.due_at IS NOT NULL
GROUP BY b.interest_rate
