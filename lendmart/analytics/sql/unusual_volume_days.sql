WITH daily AS (
    SELECT day, count(loan_id) AS total_loans
    FROM days_to_date LEFT JOIN loans_to_date ON loan_date = day
    WHERE day < DATE '2025-10-20'
    GROUP BY ALL
)
SELECT day AS loan_date, total_loans, median(total_loans) OVER weeks_before AS baseline,
       CASE WHEN total_loans > 2 * baseline THEN 'high'
            WHEN total_loans < baseline / 2 THEN 'low'
            ELSE 'normal' END AS verdict
FROM daily
WINDOW weeks_before AS (
    PARTITION BY isodow(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
)
QUALIFY day >= min(day) OVER () + 56
