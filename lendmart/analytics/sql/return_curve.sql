WITH aged AS (
    SELECT genre, coalesce(return_date <= DATE '2025-10-20', false) AS is_back,
           (if(is_back, return_date, DATE '2025-10-20') - loan_date)::INT AS age_days
    FROM loans_to_date LEFT JOIN books USING (book_id)
    WHERE return_date IS NULL OR return_date >= loan_date
),
steps AS (
    SELECT DISTINCT genre, age_days,
           count(*) OVER (PARTITION BY genre ORDER BY age_days DESC) AS at_risk,
           count(*) FILTER (is_back) OVER (PARTITION BY genre, age_days) AS returned
    FROM aged
    QUALIFY returned > 0
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY genre ORDER BY age_days) AS still_out
FROM steps
