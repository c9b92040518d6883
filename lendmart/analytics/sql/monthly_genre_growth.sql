WITH lent AS (
    SELECT loan_id, genre, date_trunc('month', loan_date)::DATE AS month_start
    FROM loans_to_date LEFT JOIN books USING (book_id)
),
grid AS (
    SELECT genre, unnest(generate_series(
        (SELECT min(month_start) FROM lent), DATE '2025-10-01', INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM (SELECT DISTINCT genre FROM lent)
),
monthly AS (
    SELECT genre, month_start, count(loan_id) AS total_loans
    FROM (SELECT * FROM lent UNION ALL BY NAME SELECT * FROM grid)
    GROUP BY ALL
)
SELECT *, total_loans - lag(total_loans) OVER in_time AS change_on_month,
       total_loans / nullif(lag(total_loans, 12) OVER in_time, 0) - 1 AS growth_on_year,
       (sum(total_loans) OVER (PARTITION BY genre, year(month_start) ORDER BY month_start))::BIGINT
           AS year_to_date
FROM monthly
WINDOW in_time AS (PARTITION BY genre ORDER BY month_start)
