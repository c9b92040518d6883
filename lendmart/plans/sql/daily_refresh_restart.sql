SELECT nullif(genre, '') AS genre, status, count(*) AS fact_rows,
       coalesce(sum(days_loaned), 0)::BIGINT AS total_days,
       sum(is_overdue)::BIGINT AS total_overdue
FROM typed_loans LEFT JOIN books USING (book_id)
GROUP BY 1, 2
