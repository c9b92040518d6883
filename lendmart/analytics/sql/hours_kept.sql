-- The hours of each returned loan, whose monthly quantiles are estimated.
SELECT year, month, (epoch(return_date) - epoch(loan_timestamp)) / 3600 AS kept
FROM typed_loans
WHERE kept IS NOT NULL
