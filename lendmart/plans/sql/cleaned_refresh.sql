SELECT book_id, title AS book_title, year(loan_timestamp)::INT AS year,
       month(loan_timestamp)::INT AS month, count(*) AS total_loans,
       avg(whole_days(loan_timestamp, return_date, '2025-10-20')) AS avg_days_loaned,
       sum(overdue(status, return_date, due_date))::BIGINT AS total_overdue
FROM clean_loans JOIN clean_books USING (book_id)
WHERE loan_timestamp::DATE <= DATE '2026-10-20'
GROUP BY ALL
