SELECT book_id, strip_space(title) AS title, author, isbn, genre,
       valid_date(publication_date) AS publication_date, total_copies
FROM landed_books
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY row_no) = 1
