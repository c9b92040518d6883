SELECT year, month, monthly_loan_volume AS loan_volume,
       half_up(overdue_rate_kpi * 100, 2) AS overdue_rate_pct,
       half_up(avg_loan_duration_system, 1) AS avg_days_loaned
FROM monthly_kpi_summary
ORDER BY year, month
