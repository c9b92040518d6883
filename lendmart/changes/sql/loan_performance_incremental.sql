WITH parsed AS (
    SELECT book_id, status, valid_timestamp(loan_timestamp) AS lent, valid_date(due_date) AS due,
           valid_date(return_date) AS back
    FROM merge_loan_changes
)
SELECT book_id, year(lent)::INT AS year, month(lent)::INT AS month, count(*) AS total_loans,
       avg(whole_days(lent, back, '2025-12-01')) AS avg_days_loaned,
       sum(overdue(status, back, due))::BIGINT AS total_overdue,
       avg(overdue(status, back, due)) AS monthly_overdue_rate
FROM parsed
WHERE lent::DATE <= DATE '2026-12-01'
GROUP BY ALL
