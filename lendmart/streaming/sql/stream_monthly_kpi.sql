SELECT * FROM monthly_kpi_summary
