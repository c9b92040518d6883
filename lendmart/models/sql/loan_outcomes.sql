-- Each dated loan's split and how it turned out: the exact columns of the two outcome models.
SELECT loan_id,
       CASE WHEN loan_date < '2025-04-01' THEN 'train'
            WHEN loan_date <= '2025-08-31' THEN 'test'
            ELSE 'score' END AS split,
       is_overdue,
       if(return_date >= loan_date, days_loaned, NULL) AS actual_days
FROM typed_loans
WHERE loan_date IS NOT NULL
