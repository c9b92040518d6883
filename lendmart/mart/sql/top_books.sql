SELECT title AS book_title, count(*) AS total_loans
FROM loans_in_calendar LEFT JOIN books USING (book_id)
GROUP BY ALL
ORDER BY total_loans DESC, book_title NULLS LAST
LIMIT 5
