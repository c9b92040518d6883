SELECT a.patron_id AS patron_id_a, b.patron_id AS patron_id_b, count(*) AS shared_books,
       count(*) / (a.books_read + b.books_read - count(*)) AS similarity
FROM readings AS a JOIN readings AS b ON a.book_id = b.book_id AND a.patron_id < b.patron_id
WHERE a.books_read >= 5 AND b.books_read >= 5
GROUP BY a.patron_id, b.patron_id, a.books_read, b.books_read
HAVING similarity >= 0.5
