-- The loans after the whole feed, with typed dates and the measures for the feed's run date.
SELECT *, whole_days(loan_timestamp, return_date, '2025-12-01') AS days_loaned,
       overdue(status, return_date, due_date) AS is_overdue
FROM (
    SELECT * REPLACE (
        valid_timestamp(loan_timestamp) AS loan_timestamp,
        valid_date(due_date) AS due_date,
        valid_date(return_date) AS return_date
    )
    FROM merge_loan_changes
)
