SELECT * REPLACE (half_up(avg_days_loaned, 1) AS avg_days_loaned)
FROM (
    SELECT if(DATE '2025-10-20' - membership_date < 180, 'new', 'established') AS member_group,
           count(*) AS total_loans, avg(days_loaned) AS avg_days_loaned
    FROM typed_loans LEFT JOIN typed_patrons USING (patron_id)
    GROUP BY ALL
)
