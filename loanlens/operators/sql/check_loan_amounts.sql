-- Tax not 4.538% of principal (tolerance 0.01), or due amount below principal plus tax.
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
