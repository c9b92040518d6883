SELECT count(*) AS total_records_fact, count(DISTINCT book_id) AS unique_books,
       count(DISTINCT patron_id) AS unique_patrons, avg(days_loaned) AS avg_loan_duration,
       coalesce(sum(is_overdue), 0)::BIGINT AS total_overdue
FROM typed_loans
