-- Rows of each published report, and the sum of its loan_issued where it has that column.
SELECT 'monthly_issuance' AS report, COUNT(*) AS row_cnt, CAST(coalesce(SUM(loan_issued), 0) AS BIGINT) AS loan_issued FROM {monthly_issuance}
UNION ALL
SELECT 'batch_adherence' AS report, COUNT(*) AS row_cnt, CAST(coalesce(SUM(loan_issued), 0) AS BIGINT) AS loan_issued FROM {batch_adherence}
UNION ALL
SELECT 'default_rate_by_interest_rate' AS report, COUNT(*) AS row_cnt, CAST(coalesce(SUM(loan_issued), 0) AS BIGINT) AS loan_issued FROM {default_rate_by_interest_rate}
UNION ALL
SELECT 'default_rate_by_batch' AS report, COUNT(*) AS row_cnt, CAST(coalesce(SUM(loan_issued), 0) AS BIGINT) AS loan_issued FROM {default_rate_by_batch}
UNION ALL
SELECT 'default_rate_by_month' AS report, COUNT(*) AS row_cnt, CAST(coalesce(SUM(loan_issued), 0) AS BIGINT) AS loan_issued FROM {default_rate_by_month}
UNION ALL
SELECT 'monthly_profitability' AS report, COUNT(*) AS row_cnt, CAST(coalesce(SUM(loan_issued), 0) AS BIGINT) AS loan_issued FROM {monthly_profitability}
UNION ALL
SELECT 'yearly_summary' AS report, COUNT(*) AS row_cnt, CAST(coalesce(SUM(loan_issued), 0) AS BIGINT) AS loan_issued FROM {yearly_summary}
UNION ALL
SELECT 'yearly_growth' AS report, COUNT(*) AS row_cnt, CAST(NULL AS BIGINT) AS loan_issued FROM {yearly_growth}
UNION ALL
SELECT 'best_clients' AS report, COUNT(*) AS row_cnt, CAST(NULL AS BIGINT) AS loan_issued FROM {best_clients}
UNION ALL
SELECT 'worst_clients' AS report, COUNT(*) AS row_cnt, CAST(NULL AS BIGINT) AS loan_issued FROM {worst_clients}
