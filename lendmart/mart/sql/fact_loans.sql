SELECT loan_id, book_key, patron_key,
       coalesce(strftime(loan_date, '%Y%m%d')::INT, -1) AS loan_date_key,
       coalesce(strftime(due_date, '%Y%m%d')::INT, -1) AS due_date_key,
       coalesce(strftime(return_date, '%Y%m%d')::INT, -1) AS return_date_key,
       1 AS loan_count, days_loaned, is_overdue, status
FROM typed_loans
JOIN book_keys USING (book_id)
JOIN patron_keys USING (patron_id)
