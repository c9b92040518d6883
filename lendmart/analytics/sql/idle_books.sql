SELECT book_id, title, genre, total_copies, count(loan_id) AS lifetime_loans,
       max(loan_date) AS last_loan_date, (DATE '2025-10-20' - max(loan_date))::INT AS idle_days
FROM books LEFT JOIN loans_to_date USING (book_id)
GROUP BY ALL
HAVING count(*) FILTER (loan_date > DATE '2024-10-20') = 0
