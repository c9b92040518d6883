-- The true counts that the monthly sketches estimate.
SELECT year, month, count(*) AS total_loans, count(DISTINCT patron_id) AS approx_patrons,
       count(DISTINCT book_id) AS approx_books,
       (SELECT count(DISTINCT patron_id) FROM loans_in_calendar
        WHERE (this.year - year) * 12 + this.month - month BETWEEN 0 AND 11) AS approx_patrons_12m
FROM loans_in_calendar AS this
GROUP BY year, month
