WITH tallies AS (
    SELECT table_name, column_name, value AS bad_value, count(*) AS row_count,
           min(row_no) AS first_row_no, table_name || '.' || column_name AS path
    FROM landed_cells
    GROUP BY ALL
),
judged AS (
    SELECT *, CASE
        WHEN bad_value IS NULL THEN if(column_name IN (
            'isbn', 'genre', 'publication_date', 'address', 'email', 'phone', 'return_date'
        ), NULL, 'not_null')
        WHEN path IN ('books.book_id', 'patrons.patron_id', 'loans.loan_id') AND row_count > 1
            THEN 'primary_key'
        WHEN path IN ('books.isbn', 'patrons.email') AND row_count > 1 THEN 'unique'
        WHEN path = 'loans.book_id'
            AND NOT EXISTS (SELECT 1 FROM landed_books WHERE book_id = bad_value)
            THEN 'foreign_key'
        WHEN path = 'loans.patron_id'
            AND NOT EXISTS (SELECT 1 FROM landed_patrons WHERE patron_id = bad_value)
            THEN 'foreign_key'
    END AS constraint_type
    FROM tallies
)
SELECT table_name, constraint_type, column_name, bad_value, row_count, first_row_no
FROM judged
WHERE constraint_type IS NOT NULL
