-- The ids of each loan, with its position in the order of issue.
SELECT book_id, patron_id, row_number() OVER (ORDER BY length(loan_id), loan_id) AS issued
FROM loans
