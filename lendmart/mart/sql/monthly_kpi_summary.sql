SELECT year, month, count(*) AS monthly_loan_volume,
       sum(days_loaned) / count(*) AS avg_loan_duration_system,
       sum(is_overdue)::BIGINT AS total_overdue_volume,
       sum(is_overdue) / count(*) AS overdue_rate_kpi
FROM loans_in_calendar
GROUP BY ALL
