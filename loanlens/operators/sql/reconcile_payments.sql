WITH recorded AS (
  SELECT loan_id, coalesce(max(amount_paid), 0)::DECIMAL(18,2) AS recorded FROM loans GROUP BY loan_id
), received AS (
  SELECT loan_id, coalesce(sum(amount::DECIMAL(18,2)), 0) AS received FROM (SELECT DISTINCT * FROM payments) GROUP BY loan_id
), compared AS (
  SELECT coalesce(r.loan_id, p.loan_id) AS loan_id, recorded, coalesce(received, 0) AS received,
         coalesce(received, 0) - coalesce(recorded, 0) AS difference
  FROM recorded r FULL JOIN received p ON r.loan_id = p.loan_id
)
SELECT loan_id,
       CASE WHEN recorded IS NULL THEN 'unknown_loan' WHEN difference > 0 THEN 'received_more' ELSE 'received_less' END AS issue,
       recorded::DOUBLE AS recorded_amount, received::DOUBLE AS received_amount, difference::DOUBLE AS difference
FROM compared WHERE recorded IS NULL OR difference <> 0
