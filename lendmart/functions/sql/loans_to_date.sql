-- The loans dated no later than the default run date.
SELECT * FROM typed_loans WHERE loan_date <= DATE '2025-10-20'
