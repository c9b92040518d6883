SELECT day AS snapshot_date, count(loan_id) AS open_loans,
       count(loan_id) FILTER (due_date < day) AS past_due_loans
FROM days_to_date LEFT JOIN loan_days_out USING (day)
GROUP BY ALL
