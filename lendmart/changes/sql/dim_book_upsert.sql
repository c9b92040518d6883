WITH delivered AS (
    SELECT book_id, title, genre AS new_genre,
           min(line_id) OVER (PARTITION BY book_id) AS first_line
    FROM usable_records
    QUALIFY line_id = max(line_id) OVER (PARTITION BY book_id)
)
SELECT row_number() OVER (ORDER BY book_key NULLS LAST, first_line) AS book_key, book_id,
       if(first_line IS NULL, book_title, title) AS book_title,
       if(first_line IS NULL, genre, new_genre) AS genre
FROM dim_book FULL JOIN delivered USING (book_id)
