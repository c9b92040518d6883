WITH checked AS (
    SELECT row_no, loan_id, [problem FOR problem IN [
        if(loan_id || book_id || patron_id || loan_timestamp || due_date || status IS NULL,
           'missing_value', NULL),
        if(loan_timestamp IS NOT NULL AND valid_timestamp(loan_timestamp) IS NULL
           OR due_date IS NOT NULL AND valid_date(due_date) IS NULL
           OR return_date IS NOT NULL AND valid_date(return_date) IS NULL, 'invalid_date', NULL),
        if(status IN ('Returned', 'On Loan', 'Overdue'), NULL, 'invalid_status'),
        if(book_id IS NOT NULL AND book_matches = 0, 'unknown_book', NULL),
        if(patron_id IS NOT NULL AND patron_matches = 0, 'unknown_patron', NULL)
    ] IF problem IS NOT NULL] AS problems
    FROM landed_loan_matches
)
SELECT row_no, loan_id, len(problems) = 0 AS accepted, problems FROM checked
