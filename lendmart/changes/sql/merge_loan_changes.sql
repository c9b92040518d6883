SELECT *, NULL::BIGINT AS last_change_id
FROM loans
WHERE loan_id NOT IN (SELECT loan_id FROM loan_changes)
UNION ALL
SELECT loan_id, book_id, patron_id, loan_timestamp, due_date, return_date, status, change_id
FROM loan_changes
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
