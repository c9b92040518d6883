WITH ids AS (
    SELECT file_name, split_part(line_text, ',', 1) AS id FROM delivered_records WHERE id <> ''
)
SELECT file_name, count(id) AS id_count,
       count(id) FILTER (regexp_full_match(id, '[0-9]+')) AS numeric_ids,
       CASE id_count WHEN 0 THEN 'none' WHEN numeric_ids THEN 'numeric' ELSE 'text' END AS key_type,
       key_type <> 'numeric' AS passed
FROM (SELECT DISTINCT file_name FROM book_csv_lines) LEFT JOIN ids USING (file_name)
GROUP BY file_name
