-- DuckDB counts edits in bytes, so each pair's characters are first mapped to one byte each.
WITH folded AS (
    SELECT book_id, full_lower(name) AS author, full_lower(heading) AS title
    FROM (SELECT book_id, tidy_text(author) AS name, tidy_text(title) AS heading FROM books)
    WHERE name <> '' AND heading <> ''
),
pairs AS (
    SELECT a.book_id AS book_id_a, b.book_id AS book_id_b, a.title AS one, b.title AS other,
           array_to_string(list_distinct(string_split(a.title || b.title, '')), '') AS alphabet,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM folded AS a
    JOIN folded AS b ON a.author = b.author AND a.book_id < b.book_id
    WHERE abs(length(a.title) - length(b.title)) <= 2
)
SELECT book_id_a, book_id_b,
       levenshtein(translate(one, alphabet, bytes), translate(other, alphabet, bytes))::INT
           AS distance
FROM pairs
WHERE distance <= 2
