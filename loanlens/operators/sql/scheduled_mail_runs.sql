-- Reminders and summaries of seven runs, every second day from 2024-01-25 on.
WITH r AS (SELECT TIMESTAMP '2024-01-25 00:00:00' + to_days(2 * k::INTEGER) AS run_at FROM range(7) t(k)),
reminders AS (
  SELECT DISTINCT run_at::DATE AS run_date,
    'reminder/' || run_at::DATE || '/' || l.loan_id AS message_key, u.user_email AS recipient,
    'Loan payment reminder' AS subject,
    'Hello ' || coalesce(u.user_name, 'n/a') || ', your loan payment of '
      || coalesce(round(l.due_amount::DECIMAL(38,10), 2)::DECIMAL(38,2)::VARCHAR, 'n/a')
      || ' is due on ' || strftime(l.due_at, '%Y-%m-%d') || '.' AS body,
    floor(date_diff('microsecond', run_at, l.due_at) / 86400000000.0) AS due_in, l.user_id
  FROM r JOIN loans l ON l.status = 'ongoing' AND l.due_at > run_at JOIN user_details u ON u.user_id = l.user_id
),
figures AS (
  SELECT run_at,
    count(*) FILTER (WHERE created_at > run_at - INTERVAL 70 DAY) AS issued,
    sum(loan_amount::DECIMAL(28,10)) FILTER (WHERE created_at > run_at - INTERVAL 70 DAY) AS lent,
    count(*) FILTER (WHERE paid_at > run_at - INTERVAL 70 DAY) AS paid,
    sum(amount_paid::DECIMAL(28,10)) FILTER (WHERE paid_at > run_at - INTERVAL 70 DAY) AS received
  FROM r, loans GROUP BY run_at
)
SELECT run_date, message_key, recipient, subject, body FROM reminders
UNION ALL
SELECT run_at::DATE, 'summary/' || run_at::DATE, 'operations@example.org', 'Loan operations summary',
  'Activity in the 70 days to ' || run_at::DATE || ': ' || issued || ' loans issued for '
    || coalesce(round(lent, 2)::DECIMAL(38,2)::VARCHAR, 'n/a') || '; ' || paid || ' loans paid for '
    || coalesce(round(received, 2)::DECIMAL(38,2)::VARCHAR, 'n/a') || '.'
FROM figures
