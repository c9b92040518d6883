SELECT 'top_books' AS report, book_title AS label, total_loans AS total,
       NULL::DOUBLE AS average, NULL::DOUBLE AS overdue_rate_pct
FROM top_books
UNION ALL
SELECT 'monthly_trend', printf('%04d-%02d', year, month), loan_volume, avg_days_loaned,
       overdue_rate_pct
FROM monthly_trend
UNION ALL
SELECT 'member_tenure', member_group, total_loans, avg_days_loaned, NULL FROM member_tenure
UNION ALL
SELECT 'genre_distribution', genre, total_loans, avg_days_loaned, NULL FROM genre_distribution
UNION ALL
SELECT 'weekend_usage', day_type, total_volume, avg_daily_loans, NULL FROM weekend_usage
