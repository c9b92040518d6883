SELECT loan_id, book_id, patron_id, name AS patron_name, membership_date, title AS book_title,
       genre, author, loan_timestamp, due_date, return_date, status, duration_days, is_late
FROM typed_loans
LEFT JOIN books USING (book_id)
LEFT JOIN typed_patrons USING (patron_id)
