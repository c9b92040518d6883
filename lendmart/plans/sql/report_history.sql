SELECT run_date, count(*) AS total_records_fact, count(DISTINCT book_id) AS unique_books,
       count(DISTINCT patron_id) AS unique_patrons,
       avg(whole_days(loan_timestamp, return_date, run_date)) AS avg_loan_duration,
       sum(is_overdue)::BIGINT AS total_overdue
FROM (SELECT *, DATE '2025-10-20' + unnest([0, 1, 2]) AS run_date FROM typed_loans)
GROUP BY ALL
