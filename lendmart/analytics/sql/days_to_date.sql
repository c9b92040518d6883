-- Every day from the first loan to the default run date.
SELECT unnest(generate_series(min(loan_date), DATE '2025-10-20', INTERVAL 1 DAY))::DATE AS day
FROM loans_to_date
