-- Clients allowed a loan whose cluster of shared contacts has a member with an open loan or a default.
WITH clusters AS (SELECT * FROM {shared_contact_clusters}),
eligible AS (SELECT * FROM {new_loan_eligibility}),
s AS (
    SELECT user_id, loan_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status FROM loans
), burdens AS (
    SELECT c.cluster_id,
           COUNT(DISTINCT c.user_id) FILTER (WHERE s.status = 'ongoing' AND NOT EXISTS (
               SELECT 1 FROM s o WHERE o.user_id = s.user_id AND o.loan_id = s.loan_id AND o.status IN ('paid', 'default')
           )) AS open_loan_clients,
           COUNT(DISTINCT c.user_id) FILTER (WHERE s.status = 'default') AS default_clients
    FROM clusters c JOIN s ON s.user_id = c.user_id
    GROUP BY c.cluster_id
)
SELECT c.user_id, c.cluster_id, b.open_loan_clients, b.default_clients, e.max_new_loan
FROM clusters c JOIN eligible e ON e.user_id = c.user_id AND e.may_borrow
JOIN burdens b ON b.cluster_id = c.cluster_id AND (b.open_loan_clients > 0 OR b.default_clients > 0)
