SELECT row_no, loan_id, book_id, patron_id,
       CASE WHEN row_number() OVER (PARTITION BY loan_id ORDER BY row_no) > 1 THEN 'repeated_key'
            WHEN loan_id || book_id || patron_id || loan_timestamp || due_date IS NULL
                THEN 'incomplete'
            WHEN book_matches = 0 AND patron_matches = 0 THEN 'unknown_both'
            WHEN book_matches = 0 THEN 'unknown_book'
            WHEN patron_matches = 0 THEN 'unknown_patron'
       END AS reason
FROM landed_loan_matches
QUALIFY reason IS NOT NULL
