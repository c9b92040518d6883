WITH changes AS (
    SELECT *, count(*) AS deliveries,
           if(change_type = 'delete', NULL,
              [book_id, patron_id, loan_timestamp, due_date, return_date, status]) AS state
    FROM loan_changes
    GROUP BY ALL
),
starts AS (
    SELECT loan_id, [book_id, patron_id, loan_timestamp, due_date, return_date, status] AS start
    FROM loans
),
steps AS (
    SELECT *, if(row_number() OVER history = 1, start, lag(state) OVER history) AS former,
           min(received_at) OVER (history ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS soonest
    FROM changes LEFT JOIN starts USING (loan_id)
    WINDOW history AS (PARTITION BY loan_id ORDER BY changed_at, change_id)
)
SELECT change_id, loan_id, deliveries,
       CASE WHEN former IS NULL AND change_type = 'insert' THEN 'inserted'
            WHEN former IS NULL AND change_type = 'delete' THEN 'delete_of_missing'
            WHEN former IS NULL THEN 'missing_insert'
            WHEN change_type = 'insert' THEN 'insert_of_existing'
            WHEN change_type = 'delete' THEN 'deleted'
            WHEN former IS NOT DISTINCT FROM state THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       former[6] AS previous_status, coalesce(soonest < received_at, false) AS overtaken
FROM steps
