-- Unknown statuses, denial data on approved clients, payment dates on unpaid loans.
SELECT DISTINCT * FROM (
    SELECT 'borrowers' AS table_name, CAST(user_id AS BIGINT) AS key_value, 'unknown_status' AS rule
    FROM borrowers WHERE status IS NULL OR status NOT IN ('approved', 'denied')
    UNION ALL
    SELECT 'borrowers', CAST(user_id AS BIGINT), 'denial_fields_on_approved'
    FROM borrowers WHERE status = 'approved' AND (denied_reason IS NOT NULL OR denied_at IS NOT NULL)
    UNION ALL
    SELECT 'loans', CAST(loan_id AS BIGINT), 'unknown_status'
    FROM loans WHERE status IS NULL OR status NOT IN ('paid', 'default', 'ongoing')
    UNION ALL
    SELECT 'loans', CAST(loan_id AS BIGINT), 'paid_at_not_paid'
    FROM loans WHERE paid_at IS NOT NULL AND (status IS NULL OR status <> 'paid')
) v
