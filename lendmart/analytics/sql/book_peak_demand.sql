SELECT book_id, total_copies, max(lent) AS peak_out,
       first(day ORDER BY lent DESC, day) AS peak_date,
       count(*) FILTER (lent >= total_copies) AS days_all_out
FROM (SELECT book_id, day, count(*) AS lent FROM loan_days_out GROUP BY ALL)
JOIN books USING (book_id)
GROUP BY ALL
