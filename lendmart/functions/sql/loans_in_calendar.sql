-- The loans dated no later than a year after the default run date.
SELECT * FROM typed_loans WHERE loan_date <= DATE '2026-10-20'
