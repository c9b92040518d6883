WITH tidied AS (
    SELECT row_no, strip_space(book_id) AS id, ltrim(id, 'Bb0') AS number,
           nullif(tidy_text(title), '') AS title,
           nullif(regexp_replace(isbn, '-|' || white_space(), '', 'g'), '') AS isbn
    FROM landed_books
)
SELECT row_no,
       if(regexp_full_match(id, '[Bb]?[0-9]+'),
          'B' || repeat('0', greatest(5 - length(number), 0)) || number, NULL) AS book_id,
       title, isbn,
       CASE WHEN regexp_full_match(isbn, '97[89][0-9]{10}')
                THEN list_sum([isbn[i]::INT * (3 - 2 * (i % 2)) FOR i IN range(1, 14)]) % 10 = 0
            WHEN isbn IS NOT NULL THEN false
       END AS isbn_valid
FROM tidied
