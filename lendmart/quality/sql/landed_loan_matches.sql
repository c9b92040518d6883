-- Each landed loan with the number of landed books and patrons that have its ids.
SELECT *,
       (SELECT count(*) FROM landed_books WHERE book_id = loan.book_id) AS book_matches,
       (SELECT count(*) FROM landed_patrons WHERE patron_id = loan.patron_id) AS patron_matches
FROM landed_loans AS loan
