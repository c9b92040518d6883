-- Books with a typed publication date.
SELECT * REPLACE (valid_date(publication_date) AS publication_date) FROM books
