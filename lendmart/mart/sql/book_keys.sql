SELECT row_number() OVER (ORDER BY min(issued)) AS book_key, book_id
FROM loans_in_issue_order
GROUP BY book_id
