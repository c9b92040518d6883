-- The incrementally kept fact without its surrogate keys, of which the added ones are not fixed.
SELECT loan_id, book_id, patron_id,
       coalesce(strftime(loan_timestamp, '%Y%m%d')::INT, -1) AS loan_date_key,
       coalesce(strftime(due_date, '%Y%m%d')::INT, -1) AS due_date_key,
       coalesce(strftime(return_date, '%Y%m%d')::INT, -1) AS return_date_key,
       1 AS loan_count, days_loaned, is_overdue, status
FROM changed_loans
