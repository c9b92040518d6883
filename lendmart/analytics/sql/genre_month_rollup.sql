SELECT CASE grouping(genre, year, month)
           WHEN 0 THEN 'genre_month' WHEN 1 THEN 'genre_year' WHEN 3 THEN 'genre'
           WHEN 4 THEN 'month' WHEN 5 THEN 'year' ELSE 'all' END AS level,
       genre, year, month, count(*) AS total_loans, count(DISTINCT patron_id) AS unique_patrons,
       avg(days_loaned) AS avg_days_loaned, sum(is_overdue)::BIGINT AS total_overdue
FROM loans_in_calendar LEFT JOIN books USING (book_id)
GROUP BY GROUPING SETS ((genre, year, month), (genre, year), (genre), (year, month), (year), ())
HAVING count(*) > 0
