SELECT loan_id, book_id, patron_id, valid_timestamp(loan_timestamp) AS loan_timestamp,
       valid_date(due_date) AS due_date, valid_date(return_date) AS return_date, status
FROM (
    SELECT * FROM landed_loans QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY row_no) = 1
) AS firsts
WHERE loan_id IS NOT NULL AND firsts.loan_timestamp IS NOT NULL AND firsts.due_date IS NOT NULL
  AND book_id IN (SELECT book_id FROM landed_books)
  AND patron_id IN (SELECT patron_id FROM landed_patrons)
