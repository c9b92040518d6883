SELECT status, is_late, is_overdue = 1 AS is_overdue, count(*) AS total_loans,
       count(*) FILTER (return_date IS NULL) AS open_loans,
       count(*) FILTER (return_date IS NULL AND duration_days <> days_loaned) AS duration_mismatches
FROM typed_loans
GROUP BY 1, 2, 3
