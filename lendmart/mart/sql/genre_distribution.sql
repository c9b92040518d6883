SELECT * REPLACE (half_up(avg_days_loaned, 1) AS avg_days_loaned)
FROM (
    SELECT genre, count(*) AS total_loans, avg(days_loaned) AS avg_days_loaned
    FROM typed_loans LEFT JOIN books USING (book_id)
    GROUP BY ALL
)
ORDER BY total_loans DESC, genre NULLS LAST
