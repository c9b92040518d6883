WITH volumes AS (
    SELECT is_weekend, sum(monthly_loan_volume)::BIGINT AS total_volume
    FROM monthly_kpi_summary JOIN dim_date USING (year, month)
    GROUP BY ALL
),
day_counts AS (SELECT is_weekend, count(*) AS day_count FROM dim_date GROUP BY ALL)
SELECT if(is_weekend = 1, 'weekend', 'weekday') AS day_type, total_volume,
       half_up(total_volume / day_count, 0) AS avg_daily_loans
FROM volumes JOIN day_counts USING (is_weekend)
ORDER BY is_weekend DESC
