WITH counted AS (
    SELECT file_name,
           (SELECT max(declared_rows) FROM csv_manifest WHERE file_name = f.file_name)
               AS declared_rows,
           (SELECT count(*) FROM delivered_records WHERE file_name = f.file_name) AS actual_rows
    FROM (SELECT file_name FROM csv_manifest UNION SELECT file_name FROM book_csv_lines) AS f
)
SELECT *,
       CASE WHEN file_name NOT IN (SELECT file_name FROM book_csv_lines) THEN 'missing'
            WHEN actual_rows = 0 THEN 'empty'
            WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN declared_rows <> actual_rows THEN 'count_mismatch'
            ELSE 'ok' END AS verdict
FROM counted
