WITH events AS (
    SELECT loan_date AS activity_date, 'made' AS role FROM typed_loans
    UNION ALL SELECT due_date, 'due' FROM typed_loans
    UNION ALL SELECT return_date, 'returned' FROM typed_loans
    UNION ALL SELECT membership_date, 'joined' FROM typed_patrons
)
SELECT activity_date, count(*) FILTER (role = 'made') AS loans_made,
       count(*) FILTER (role = 'due') AS loans_due,
       count(*) FILTER (role = 'returned') AS loans_returned,
       count(*) FILTER (role = 'joined') AS new_members
FROM events
WHERE activity_date IS NOT NULL
GROUP BY ALL
