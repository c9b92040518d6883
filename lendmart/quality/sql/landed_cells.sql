-- Every value of the landed extracts as text, one to a row.
SELECT 'books' AS table_name, *
FROM (SELECT * REPLACE (total_copies::VARCHAR AS total_copies) FROM landed_books)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'patrons', *
FROM landed_patrons UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'loans', *
FROM landed_loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
