-- Share of the due amount collected per calendar month of the due date, loans due by 2024-01-25.
WITH current_rows AS (
    SELECT * FROM loans
    QUALIFY row_number() OVER (
        PARTITION BY loan_id
        ORDER BY COALESCE(lower(trim(status)) IN ('paid', 'default'), false) DESC,
                 COALESCE(status IN ('paid', 'default'), false) DESC,
                 amount_paid DESC NULLS LAST, user_id DESC NULLS LAST, created_at DESC NULLS LAST, due_at DESC NULLS LAST,
                 paid_at DESC NULLS LAST, status DESC NULLS LAST, loan_amount DESC NULLS LAST, tax DESC NULLS LAST,
                 due_amount DESC NULLS LAST
    ) = 1
), g AS (
    SELECT CAST(year(due_at) AS INTEGER) AS years,
           CAST(month(due_at) AS INTEGER) AS months,
           COUNT(*) AS n,
           SUM(CASE WHEN due_amount IS NOT NULL AND amount_paid IS NOT NULL THEN TRY_CAST(due_amount AS DECIMAL(28,10)) END) AS d,
           SUM(CASE WHEN due_amount IS NOT NULL AND amount_paid IS NOT NULL THEN TRY_CAST(amount_paid AS DECIMAL(28,10)) END) AS p
    FROM current_rows
    WHERE due_at <= TIMESTAMP '2024-01-25 00:00:00'
    GROUP BY 1, 2
)
SELECT years, months,
       CAST(n AS BIGINT) AS loans_due,
       CAST(CAST(d AS VARCHAR) AS DOUBLE) AS amount_due,
       CAST(CAST(p AS VARCHAR) AS DOUBLE) AS amount_collected,
       CASE WHEN CAST(CAST(d AS VARCHAR) AS DOUBLE) <> 0
            THEN CAST(100 AS DOUBLE) * CAST(CAST(p AS VARCHAR) AS DOUBLE) / CAST(CAST(d AS VARCHAR) AS DOUBLE) END AS collection_rate
FROM g
ORDER BY years, months
