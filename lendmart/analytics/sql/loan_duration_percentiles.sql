SELECT genre, year, total_loans,
       days[(50 * total_loans + 99) // 100] AS p50_days,
       days[(90 * total_loans + 99) // 100] AS p90_days,
       days[(99 * total_loans + 99) // 100] AS p99_days,
       days[total_loans] AS max_days
FROM (
    SELECT genre, year, count(*) AS total_loans, list(days_loaned ORDER BY days_loaned) AS days
    FROM loans_in_calendar LEFT JOIN books USING (book_id)
    GROUP BY ALL
)
