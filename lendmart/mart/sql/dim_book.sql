SELECT book_key, book_id, title AS book_title, genre
FROM book_keys LEFT JOIN books USING (book_id)
