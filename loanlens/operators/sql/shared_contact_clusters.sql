-- Clients linked directly or through chains of shared e-mails or phones (reachability closure).
WITH RECURSIVE k AS (
    SELECT 'email' AS t, lower(trim(user_email)) AS v, user_id FROM user_details
    UNION ALL
    SELECT 'phone', regexp_replace(phone_number, '[^0-9]', '', 'g'), user_id FROM user_details
), keys AS (
    SELECT DISTINCT t, v, user_id FROM k WHERE v IS NOT NULL AND v <> '' AND user_id IS NOT NULL
), e AS (
    SELECT DISTINCT a.user_id AS src, b.user_id AS dst
    FROM keys a JOIN keys b ON a.t = b.t AND a.v = b.v
), reach(src, dst) AS (
    SELECT src, dst FROM e
    UNION
    SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src
), c AS (
    SELECT src AS user_id, MIN(dst) AS cluster_id, COUNT(DISTINCT dst) AS cluster_size
    FROM reach GROUP BY src
)
SELECT CAST(user_id AS BIGINT) AS user_id, CAST(cluster_id AS BIGINT) AS cluster_id, CAST(cluster_size AS BIGINT) AS cluster_size
FROM c
WHERE cluster_size >= 2
