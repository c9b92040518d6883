WITH earlier AS (
    SELECT loan_id, year, month, days_loaned, is_overdue, return_date
    FROM typed_loans
    WHERE loan_date <= DATE '2026-10-20'
),
later AS (
    SELECT loan_id, year(loan_timestamp)::INT AS year, month(loan_timestamp)::INT AS month,
           days_loaned, is_overdue, return_date
    FROM changed_loans
    WHERE loan_timestamp::DATE <= DATE '2026-12-01'
),
gone AS (
    SELECT a.year, a.month, count(*) AS volume, count(*) - count(b.loan_id) AS alone,
           count(*) FILTER (a.year <> b.year OR a.month <> b.month) AS moved,
           count(*) FILTER (a.is_overdue = 1) AS late, avg(a.days_loaned) AS days
    FROM earlier AS a LEFT JOIN later AS b ON a.loan_id = b.loan_id
    GROUP BY a.year, a.month
),
come AS (
    SELECT a.year, a.month, count(*) AS volume, count(*) - count(b.loan_id) AS alone,
           count(*) FILTER (a.year <> b.year OR a.month <> b.month) AS moved,
           count(*) FILTER (a.is_overdue = 1) AS late, avg(a.days_loaned) AS days,
           count(*) FILTER (a.year = b.year AND a.month = b.month
                            AND a.return_date IS NULL AND b.return_date IS NULL) AS aged
    FROM later AS a LEFT JOIN earlier AS b ON a.loan_id = b.loan_id
    GROUP BY a.year, a.month
)
SELECT year, month, coalesce(gone.volume, 0) AS volume_before,
       coalesce(come.alone, 0) AS added, coalesce(come.moved, 0) AS moved_in,
       coalesce(gone.alone, 0) AS removed, coalesce(gone.moved, 0) AS moved_out,
       coalesce(come.volume, 0) AS volume_after,
       coalesce(gone.late, 0) AS overdue_before, coalesce(come.late, 0) AS overdue_after,
       gone.days AS avg_days_before, come.days AS avg_days_after, coalesce(aged, 0) AS aged_loans
FROM gone FULL JOIN come USING (year, month)
