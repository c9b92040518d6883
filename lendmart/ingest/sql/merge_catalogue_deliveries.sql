WITH delivered AS (
    SELECT * EXCLUDE (line_id, file_name, accepted)
    FROM usable_records
    QUALIFY line_id = max(line_id) OVER (PARTITION BY book_id)
),
different AS (SELECT * FROM delivered EXCEPT SELECT * FROM typed_books)
SELECT *, if(book_id IN (SELECT book_id FROM books), 'updated', 'inserted') AS action FROM different
UNION ALL
SELECT *, 'unchanged' FROM typed_books WHERE book_id NOT IN (SELECT book_id FROM different)
