SELECT row_no, loan_id, book_matches, patron_matches,
       greatest(book_matches, 1) * greatest(patron_matches, 1) AS staged_rows
FROM landed_loan_matches
WHERE staged_rows > 1
