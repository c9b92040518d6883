WITH days AS (
    SELECT unnest(generate_series(min(loan_date), max(loan_date), INTERVAL 1 DAY)) AS day
    FROM loans_in_calendar
),
day_counts AS (SELECT isodow(day) > 5 AS weekend, count(*) AS day_count FROM days GROUP BY ALL),
volumes AS (
    SELECT isodow(loan_date) > 5 AS weekend, count(*) AS total_volume
    FROM loans_in_calendar
    GROUP BY ALL
)
SELECT if(weekend, 'weekend', 'weekday') AS day_type, total_volume, day_count,
       half_up(total_volume / day_count, 0) AS avg_daily_loans
FROM volumes JOIN day_counts USING (weekend)
ORDER BY weekend DESC
