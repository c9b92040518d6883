SELECT * FROM staging_loans WHERE loan_timestamp IS NOT NULL
