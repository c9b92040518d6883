SELECT genre, count(*) AS open_loans, count(*) FILTER (days <= 0) AS not_due,
       count(*) FILTER (days BETWEEN 1 AND 30) AS days_1_30,
       count(*) FILTER (days BETWEEN 31 AND 90) AS days_31_90,
       count(*) FILTER (days > 90) AS days_over_90, count(*) FILTER (days IS NULL) AS due_unknown
FROM (SELECT *, DATE '2025-10-20' - due_date AS days FROM typed_loans)
LEFT JOIN books USING (book_id)
WHERE return_date IS NULL
GROUP BY ALL
