SELECT book_id, count(*) AS open_loans, count(*) FILTER (status = 'Overdue') AS overdue_loans
FROM merge_loan_changes
WHERE valid_date(return_date) IS NULL
GROUP BY ALL
