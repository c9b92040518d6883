SELECT patron_id, strip_space(name) AS name, replace(address, chr(10), ', ') AS address, email,
       count(*) AS past_due_loans, min(due_date)::VARCHAR AS oldest_due,
       list(loan_id ORDER BY due_date, loan_id) AS loan_ids
FROM typed_loans JOIN patrons USING (patron_id)
WHERE return_date IS NULL AND due_date < DATE '2025-10-20'
GROUP BY 1, 2, 3, 4
