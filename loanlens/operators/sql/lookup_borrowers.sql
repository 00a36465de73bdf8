-- Borrowers rows of the clients named by the update requests.
SELECT * FROM borrowers
WHERE user_id IN (SELECT user_id FROM update_requests WHERE user_id IS NOT NULL)
