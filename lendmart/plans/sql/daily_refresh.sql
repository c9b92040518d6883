WITH totals AS (
    SELECT 'staging_loans' AS table_name, count(*) AS row_count, sum(duration_days) AS total
    FROM staging_loans
    UNION ALL SELECT 'dim_date', count(*), sum(is_weekend) FROM dim_date
    UNION ALL SELECT 'dim_book', count(*), sum(book_key) FROM dim_book
    UNION ALL SELECT 'dim_patron', count(*), sum(patron_key) FROM dim_patron
    UNION ALL SELECT 'fact_loans', count(*), sum(days_loaned) FROM fact_loans
    UNION ALL SELECT 'loan_performance_mart', count(*), sum(total_loans) FROM loan_performance_mart
    UNION ALL
    SELECT 'monthly_kpi_summary', count(*), sum(total_overdue_volume) FROM monthly_kpi_summary
)
SELECT table_name, row_count, coalesce(total, 0)::BIGINT AS control_total FROM totals
