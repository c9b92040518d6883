WITH listed AS (
    SELECT patron_id, name, address, email, unnest(loan_ids) AS loan_id,
           generate_subscripts(loan_ids, 1) AS place
    FROM overdue_notices
)
SELECT patron_id, name, address, email, (place - 1) // 20 + 1 AS page,
       count(*) AS past_due_loans, min(due_date) AS oldest_due,
       list(loan_id ORDER BY place) AS loan_ids
FROM listed JOIN loans USING (patron_id, loan_id)
GROUP BY ALL
