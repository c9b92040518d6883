SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, book_id))::INT
           AS place,
       book_id, count(*) AS total_loans
FROM (
    SELECT book_id, date_trunc('week', loan_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM loans_to_date
)
GROUP BY window_start, book_id
QUALIFY place <= 5
