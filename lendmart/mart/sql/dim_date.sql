WITH seen AS (
    SELECT unnest([loan_date, due_date, return_date, membership_date]) AS day
    FROM typed_loans LEFT JOIN typed_patrons USING (patron_id)
),
days AS (
    SELECT unnest(generate_series(
        coalesce(min(day), DATE '2025-01-01'), DATE '2026-10-20', INTERVAL 1 DAY
    )) AS day
    FROM seen
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date, year(day)::INT AS year,
       month(day)::INT AS month, dayname(day) AS day_name, (isodow(day) > 5)::INT AS is_weekend,
       day::TIMESTAMP AS date
FROM days
UNION ALL
SELECT -1, NULL, NULL, NULL, 'Unknown', NULL, NULL
