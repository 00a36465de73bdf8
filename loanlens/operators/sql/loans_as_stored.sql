-- The loans table exactly as stored: every row, repeats kept.
SELECT * FROM loans
