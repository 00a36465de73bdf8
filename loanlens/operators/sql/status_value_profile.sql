-- Raw status texts of borrowers and loans with counts and canonical values.
WITH s AS (
    SELECT 'borrowers' AS table_name, status, COUNT(*) AS row_count,
           CASE WHEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('approved', 'denied')
                THEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) END AS canonical
    FROM borrowers GROUP BY status
    UNION ALL
    SELECT 'loans' AS table_name, status, COUNT(*) AS row_count,
           CASE WHEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('paid', 'default', 'ongoing')
                THEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) END AS canonical
    FROM loans GROUP BY status
)
SELECT table_name, status, CAST(row_count AS BIGINT) AS row_count, canonical,
       COALESCE(status = canonical, false) AS exact
FROM s
ORDER BY table_name, status NULLS LAST
