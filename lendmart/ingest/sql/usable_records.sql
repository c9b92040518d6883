-- The delivered records that may reach the catalogue.
SELECT * FROM import_books_csv
WHERE title || author IS NOT NULL AND total_copies >= 0 AND NOT regexp_full_match(book_id, '[0-9]+')
