-- Who borrowed which book at least once, with the book's readers and the patron's books.
SELECT *, count(*) OVER (PARTITION BY book_id) AS readers,
       count(*) OVER (PARTITION BY patron_id) AS books_read
FROM (SELECT DISTINCT patron_id, book_id FROM loans)
