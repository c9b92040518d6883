WITH counts AS (
    SELECT 'dim_book' AS table_name, count(*) AS row_count FROM dim_book
    UNION ALL SELECT 'dim_patron', count(*) FROM dim_patron
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'fact_loans', count(*) FROM fact_loans
)
SELECT *,
       CASE WHEN table_name <> 'fact_loans' THEN if(row_count > 0, 'TABLE OK', 'TABLE EMPTY')
            WHEN row_count <= staging_count THEN 'Row count is valid'
            ELSE 'Unexpectedly larger than staging' END AS verdict,
       row_count > 0 AND (table_name <> 'fact_loans' OR row_count = staging_count) AS passed
FROM (SELECT *, (SELECT count(*) FROM staging_loans) AS staging_count FROM counts)
