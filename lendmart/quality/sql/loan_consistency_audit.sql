WITH findings AS (
    SELECT loan.loan_id, unnest([
        if(books.book_id IS NULL, 'unknown_book', NULL),
        if(patron.patron_id IS NULL, 'unknown_patron', NULL),
        if(loan_date IS NULL OR loan.due_date IS NULL
           OR loan.return_date IS NULL AND given.return_date IS NOT NULL, 'invalid_date', NULL),
        if(loan.due_date < loan_date, 'due_before_loan', NULL),
        if(loan.return_date < loan_date, 'return_before_loan', NULL),
        if(loan_date < membership_date, 'loan_before_membership', NULL),
        if(greatest(loan_date, loan.due_date, loan.return_date) > DATE '2026-10-20',
           'beyond_calendar', NULL),
        if(loan.status = 'Returned' AND loan.return_date IS NULL, 'returned_without_date', NULL),
        if(loan.status IN ('On Loan', 'Overdue') AND loan.return_date IS NOT NULL,
           'open_with_return_date', NULL),
        if(loan.status = 'On Loan' AND loan.return_date IS NULL
           AND loan.due_date <= DATE '2025-10-20', 'stale_on_loan', NULL)
    ]) AS finding
    FROM typed_loans AS loan
    JOIN loans AS given ON given.loan_id = loan.loan_id
    LEFT JOIN books ON books.book_id = loan.book_id
    LEFT JOIN typed_patrons AS patron ON patron.patron_id = loan.patron_id
)
SELECT * FROM findings WHERE finding IS NOT NULL
