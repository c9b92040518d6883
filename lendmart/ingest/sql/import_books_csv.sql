WITH cut AS (
    SELECT line_id, file_name, line_text,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces
    FROM delivered_records
),
unquoted AS (
    SELECT line_id, file_name,
           len(pieces) IN (6, 7) AND array_to_string(pieces, ',') = line_text AS accepted,
           [if(starts_with(piece, '"'), replace(piece[2:-2], '""', '"'), piece) FOR piece IN pieces]
               || ['1'] AS texts
    FROM cut
),
records AS (
    SELECT *, [
        if(accepted AND t NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'None', 'NaN'), t, NULL)
        FOR t IN texts
    ] AS fields
    FROM unquoted
)
SELECT line_id, file_name, accepted, fields[1] AS book_id, fields[2] AS title, fields[3] AS author,
       fields[4] AS isbn, fields[5] AS genre, valid_date(fields[6]) AS publication_date,
       if(regexp_full_match(fields[7], '-?[0-9]{1,9}'), fields[7]::INT, NULL) AS total_copies
FROM records
