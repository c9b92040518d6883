WITH used AS (
    SELECT key_column, key::BIGINT AS key FROM fact_loans
    UNPIVOT (
        key FOR key_column IN (book_key, patron_key, loan_date_key, due_date_key, return_date_key)
    )
),
matched AS (
    SELECT *,
           CASE key_column
               WHEN 'book_key' THEN (SELECT count(*) FROM dim_book WHERE book_key = key)
               WHEN 'patron_key' THEN (SELECT count(*) FROM dim_patron WHERE patron_key = key)
               ELSE (SELECT count(*) FROM dim_date WHERE date_key = key)
           END AS matches
    FROM used
)
SELECT key_column, count(*) AS fact_rows,
       count(DISTINCT key) FILTER (matches = 0) AS unmatched_keys,
       min(key) FILTER (matches = 0) AS first_unmatched_key,
       count(*) FILTER (matches = 0) AS dropped_rows,
       count(*) FILTER (matches > 1) AS multiplied_rows,
       bool_and(matches = 1) AS passed
FROM matched
GROUP BY key_column
