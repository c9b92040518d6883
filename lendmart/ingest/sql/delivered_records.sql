-- The delivered lines that are neither empty nor headers.
SELECT * FROM book_csv_lines WHERE line_text <> '' AND NOT starts_with(line_text, 'book_id,')
