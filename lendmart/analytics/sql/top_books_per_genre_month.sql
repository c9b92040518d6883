WITH counts AS (
    SELECT genre, year, month, book_id, title, count(*) AS total_loans
    FROM loans_in_calendar LEFT JOIN books USING (book_id)
    GROUP BY ALL
)
SELECT genre, year, month,
       (row_number() OVER (shelf ORDER BY total_loans DESC, book_id))::INT AS place,
       book_id, title AS book_title, total_loans,
       total_loans / sum(total_loans) OVER shelf AS genre_share
FROM counts
WINDOW shelf AS (PARTITION BY genre, year, month)
QUALIFY place <= 5
