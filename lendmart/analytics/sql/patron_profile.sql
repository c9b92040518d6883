WITH favourites AS (
    SELECT patron_id, genre AS favourite_genre
    FROM loans JOIN books USING (book_id)
    WHERE genre IS NOT NULL
    GROUP BY patron_id, genre
    QUALIFY row_number() OVER (PARTITION BY patron_id ORDER BY count(*) DESC, genre) = 1
)
SELECT patron_id, count(loan_id) AS total_loans, count(DISTINCT book_id) AS unique_books,
       count(*) FILTER (is_overdue = 1) AS total_overdue,
       coalesce(avg(is_overdue), 0) AS overdue_rate, avg(days_loaned) AS avg_days_loaned,
       max(loan_timestamp) AS last_loan, favourite_genre
FROM patrons
LEFT JOIN typed_loans USING (patron_id)
LEFT JOIN favourites USING (patron_id)
GROUP BY ALL
