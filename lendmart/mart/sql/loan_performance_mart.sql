SELECT book_key, year, month, count(*) AS total_loans, avg(days_loaned) AS avg_days_loaned,
       sum(is_overdue)::BIGINT AS total_overdue, avg(is_overdue) AS monthly_overdue_rate
FROM loans_in_calendar JOIN book_keys USING (book_id)
GROUP BY ALL
