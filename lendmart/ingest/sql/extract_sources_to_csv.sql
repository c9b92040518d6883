WITH cells AS (
    SELECT 'books' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM books)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'patrons', * FROM patrons UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loans', * FROM loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) - count(nullif(value, '')) AS null_count,
       count(DISTINCT nullif(value, '')) AS distinct_count,
       coalesce(sum(length(value)), 0)::BIGINT AS total_chars
FROM cells
GROUP BY ALL
