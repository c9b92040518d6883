WITH lent AS (
    SELECT * FROM loans_to_date WHERE return_date IS NULL OR return_date > DATE '2025-10-20'
)
SELECT book_id, total_copies, count(loan_id) AS copies_out,
       count(loan_id) FILTER (due_date < DATE '2025-10-20') AS past_due,
       greatest(total_copies - copies_out, 0) AS available,
       min(due_date) FILTER (due_date >= DATE '2025-10-20') AS next_due
FROM books LEFT JOIN lent USING (book_id)
GROUP BY book_id, total_copies
