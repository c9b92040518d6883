-- The violations of every rule, in the source tables and in the landed extracts.
WITH all_books AS (
    SELECT 'source' AS data_set, * FROM books
    UNION ALL SELECT 'landed', * EXCLUDE (row_no) FROM landed_books
),
all_patrons AS (
    SELECT 'source' AS data_set, * FROM patrons
    UNION ALL SELECT 'landed', * EXCLUDE (row_no) FROM landed_patrons
),
all_loans AS (
    SELECT 'source' AS data_set, * FROM loans
    UNION ALL SELECT 'landed', * EXCLUDE (row_no) FROM landed_loans
),
required (table_name, names) AS (
    VALUES ('books', ['book_id', 'title', 'author', 'total_copies']),
           ('patrons', ['patron_id', 'name', 'membership_date']),
           ('loans', ['loan_id', 'book_id', 'patron_id', 'loan_timestamp', 'due_date', 'status'])
),
records AS (
    SELECT data_set, 'books' AS table_name,
           [book_id, title, author, total_copies::VARCHAR] AS fields
    FROM all_books
    UNION ALL SELECT data_set, 'patrons', [patron_id, name, membership_date] FROM all_patrons
    UNION ALL
    SELECT data_set, 'loans', [loan_id, book_id, patron_id, loan_timestamp, due_date, status]
    FROM all_loans
),
cells AS (
    SELECT data_set, table_name, unnest(names) AS column_name, unnest(fields) AS value, 1 AS cell
    FROM records JOIN required USING (table_name)
),
checked AS (
    SELECT unnest(['source', 'landed']) AS data_set, *
    FROM (SELECT table_name, names[1] AS id_column, unnest(names) AS column_name FROM required)
),
tallies AS (
    SELECT data_set, table_name, column_name, column_name = id_column AS is_id,
           count(cell) AS row_count,
           count(cell) - count(value) AS not_null,
           if(is_id, count(cell) - count(DISTINCT [value]) FILTER (cell = 1), NULL) AS unique_key,
           if(is_id, coalesce(bool_and(regexp_full_match(value, '[0-9]+')), false)::BIGINT, NULL)
               AS text_key,
           if(column_name = 'total_copies', count(cell) FILTER (value LIKE '-%'), NULL)
               AS non_negative,
           if(column_name = 'status',
              count(cell) - count(cell) FILTER (value IN ('Returned', 'On Loan', 'Overdue')),
              NULL) AS allowed_status
    FROM checked LEFT JOIN cells USING (data_set, table_name, column_name)
    GROUP BY data_set, table_name, column_name, id_column
)
SELECT data_set, table_name, rule, column_name, violations, row_count
FROM tallies
UNPIVOT (violations FOR rule IN (not_null, unique_key, text_key, non_negative, allowed_status))
