-- The genres and days to forecast, with the loans that were really made.
SELECT genre, forecast_date, count(*) FILTER (loan_date = forecast_date) AS actual_loans
FROM (
    SELECT genre, loan_date, DATE '2025-09-22' + unnest(range(28))::INT AS forecast_date
    FROM typed_loans LEFT JOIN books USING (book_id)
)
GROUP BY ALL
HAVING min(loan_date) < DATE '2025-09-22'
