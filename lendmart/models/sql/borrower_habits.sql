-- What borrowers are segmented by.
SELECT patron_id, count(*) AS total_loans, avg(is_overdue) AS overdue_rate,
       (DATE '2025-10-20' - max(loan_date))::INT AS idle_days
FROM loans_to_date
GROUP BY ALL
