WITH pairs AS (
    SELECT a.book_id, b.book_id AS other_book_id, count(*) AS shared_readers,
           count(*) / (a.readers + b.readers - count(*)) AS similarity
    FROM readings AS a JOIN readings AS b ON a.patron_id = b.patron_id AND a.book_id <> b.book_id
    GROUP BY a.book_id, b.book_id, a.readers, b.readers
    HAVING count(*) >= 2
)
SELECT book_id,
       (row_number() OVER (PARTITION BY book_id ORDER BY similarity DESC, other_book_id))::INT
           AS place,
       other_book_id, shared_readers, similarity
FROM pairs
QUALIFY place <= 5
