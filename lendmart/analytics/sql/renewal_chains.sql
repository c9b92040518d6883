WITH ordered AS (
    SELECT *, row_number() OVER in_time AS turn,
           coalesce(loan_date - lag(return_date) OVER in_time IN (0, 1), false) AS continues
    FROM typed_loans
    WHERE loan_date IS NOT NULL
    WINDOW in_time AS (PARTITION BY patron_id, book_id ORDER BY loan_timestamp, loan_id)
),
chained AS (
    SELECT *, max(turn) FILTER (NOT continues) OVER (PARTITION BY patron_id, book_id ORDER BY turn)
                  AS first_turn
    FROM ordered
)
SELECT first(loan_id ORDER BY turn) AS first_loan_id, patron_id, book_id, count(*) AS chain_loans,
       first(loan_date ORDER BY turn) AS started, last(return_date ORDER BY turn) AS ended
FROM chained
GROUP BY patron_id, book_id, first_turn
HAVING count(*) > 1
