-- Loans with typed dates, their day, year and month, and the measures for the default run time.
SELECT *,
       loan_timestamp::DATE AS loan_date,
       year(loan_timestamp)::INT AS year,
       month(loan_timestamp)::INT AS month,
       whole_days(loan_timestamp, return_date, '2025-10-20 00:00:00') AS days_loaned,
       whole_days(loan_timestamp, return_date, '2025-10-20 12:00:00') AS duration_days,
       coalesce(coalesce(return_date, TIMESTAMP '2025-10-20 12:00:00') > due_date, false)
           AS is_late,
       overdue(status, return_date, due_date) AS is_overdue
FROM (
    SELECT * REPLACE (
        valid_timestamp(loan_timestamp) AS loan_timestamp,
        valid_date(due_date) AS due_date,
        valid_date(return_date) AS return_date
    )
    FROM loans
)
