-- Every integrity and lending-rule check, as one list without repeats.
SELECT * FROM (
    SELECT * FROM (
        SELECT DISTINCT * FROM (
            SELECT 'borrowers' AS table_name, CAST(user_id AS BIGINT) AS key_value, 'duplicate_key' AS rule
            FROM borrowers WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
            UNION ALL
            SELECT 'loans', CAST(loan_id AS BIGINT), 'duplicate_key'
            FROM loans WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING COUNT(*) > 1
            UNION ALL
            SELECT 'user_details', CAST(user_id AS BIGINT), 'duplicate_key'
            FROM user_details WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
        ) v
    ) check_primary_keys
    UNION
    SELECT * FROM (
        SELECT DISTINCT * FROM (
            SELECT 'borrowers' AS table_name, CAST(user_id AS BIGINT) AS key_value, 'null_user_id' AS rule FROM borrowers WHERE user_id IS NULL
            UNION ALL
            SELECT 'borrowers', CAST(user_id AS BIGINT), 'null_created_at' FROM borrowers WHERE created_at IS NULL
            UNION ALL
            SELECT 'loans', CAST(loan_id AS BIGINT), 'null_user_id' FROM loans WHERE user_id IS NULL
            UNION ALL
            SELECT 'loans', CAST(loan_id AS BIGINT), 'null_loan_id' FROM loans WHERE loan_id IS NULL
            UNION ALL
            SELECT 'user_details', CAST(user_id AS BIGINT), 'null_user_id' FROM user_details WHERE user_id IS NULL
        ) v
    ) check_not_null
    UNION
    SELECT * FROM (
        SELECT DISTINCT 'loans' AS table_name, CAST(l.loan_id AS BIGINT) AS key_value, 'no_borrower' AS rule
        FROM loans l
        WHERE l.user_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM borrowers b WHERE b.user_id = l.user_id)
    ) check_foreign_keys
    UNION
    SELECT * FROM (
        SELECT DISTINCT * FROM (
            SELECT 'borrowers' AS table_name, CAST(user_id AS BIGINT) AS key_value, 'too_long_status' AS rule FROM borrowers WHERE length(status) > 20
            UNION ALL
            SELECT 'borrowers', CAST(user_id AS BIGINT), 'too_long_denied_reason' FROM borrowers WHERE length(denied_reason) > 200
            UNION ALL
            SELECT 'loans', CAST(loan_id AS BIGINT), 'too_long_status' FROM loans WHERE length(status) > 20
            UNION ALL
            SELECT 'user_details', CAST(user_id AS BIGINT), 'too_long_user_name' FROM user_details WHERE length(user_name) > 20
            UNION ALL
            SELECT 'user_details', CAST(user_id AS BIGINT), 'too_long_user_email' FROM user_details WHERE length(user_email) > 20
            UNION ALL
            SELECT 'user_details', CAST(user_id AS BIGINT), 'too_long_user_address' FROM user_details WHERE length(user_address) > 100
            UNION ALL
            SELECT 'user_details', CAST(user_id AS BIGINT), 'too_long_phone_number' FROM user_details WHERE length(phone_number) > 10
        ) v
    ) check_text_lengths
    UNION
    SELECT * FROM (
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
    ) check_status_fields
    UNION
    SELECT * FROM (
        SELECT DISTINCT 'loans' AS table_name, CAST(loan_id AS BIGINT) AS key_value, 'term_not_90_days' AS rule
        FROM loans
        WHERE created_at IS NOT NULL AND due_at IS NOT NULL
          AND CAST(due_at AS DATE) - CAST(created_at AS DATE) <> 90
    ) check_loan_term
    UNION
    SELECT * FROM (
        SELECT DISTINCT * FROM (
            SELECT 'loans' AS table_name, CAST(loan_id AS BIGINT) AS key_value, 'tax_mismatch' AS rule
            FROM loans
            WHERE loan_amount IS NOT NULL AND tax IS NOT NULL
              AND abs(tax - CAST(0.04538 AS DOUBLE) * loan_amount) > CAST(0.01 AS DOUBLE)
            UNION ALL
            SELECT 'loans', CAST(loan_id AS BIGINT), 'due_below_principal_plus_tax'
            FROM loans
            WHERE loan_amount IS NOT NULL AND tax IS NOT NULL AND due_amount IS NOT NULL
              AND due_amount < loan_amount + tax - CAST(0.01 AS DOUBLE)
        ) v
    ) check_loan_amounts
    UNION
    SELECT * FROM (
        SELECT DISTINCT 'loans' AS table_name, CAST(l.loan_id AS BIGINT) AS key_value, 'over_credit_limit' AS rule
        FROM loans l
        WHERE EXISTS (SELECT 1 FROM borrowers b WHERE b.user_id = l.user_id AND l.loan_amount > b.credit_limit)
    ) check_credit_limit
    UNION
    SELECT * FROM (
        WITH d AS (
            SELECT DISTINCT * FROM loans
            WHERE created_at IS NOT NULL AND status IN ('paid', 'default', 'ongoing')
        )
        SELECT DISTINCT 'loans' AS table_name, CAST(l.loan_id AS BIGINT) AS key_value, 'overlapping_open_loan' AS rule
        FROM d l
        WHERE EXISTS (
            SELECT 1 FROM d e
            WHERE e.user_id = l.user_id
              AND (e.created_at < l.created_at OR (e.created_at = l.created_at AND e.loan_id < l.loan_id))
              AND (e.status = 'ongoing'
                   OR (e.status = 'paid' AND e.paid_at > l.created_at)
                   OR (e.status = 'default' AND e.due_at > l.created_at))
        )
    ) check_single_open_loan
    UNION
    SELECT * FROM (
        SELECT DISTINCT * FROM (
            SELECT 'loans' AS table_name, CAST(l.loan_id AS BIGINT) AS key_value, 'issued_after_denial' AS rule
            FROM loans l
            WHERE l.created_at IS NOT NULL
              AND EXISTS (SELECT 1 FROM borrowers b
                          WHERE b.user_id = l.user_id AND b.denied_at IS NOT NULL AND l.created_at > b.denied_at)
            UNION ALL
            SELECT 'loans', CAST(l.loan_id AS BIGINT), 'issued_after_default'
            FROM loans l
            WHERE l.created_at IS NOT NULL
              AND EXISTS (SELECT 1 FROM loans e
                          WHERE e.user_id = l.user_id AND e.created_at IS NOT NULL
                            AND (e.created_at < l.created_at OR (e.created_at = l.created_at AND e.loan_id < l.loan_id))
                            AND e.status = 'default' AND e.due_at <= l.created_at)
        ) v
    ) check_borrower_eligibility
) v
