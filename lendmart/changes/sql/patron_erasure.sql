WITH closed AS (
    SELECT patron_id
    FROM patron_changes
    QUALIFY row_number() OVER (PARTITION BY patron_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type = 'delete'
),
copies AS (
    SELECT 'patrons' AS table_name, patron_id, [name, address, email, phone, membership_date] AS held
    FROM patrons
    UNION ALL
    SELECT 'staging_loans', patron_id, [patron_name, membership_date::VARCHAR] FROM staging_loans
    UNION ALL
    SELECT 'dim_patron', patron_id, [patron_name, membership_date::VARCHAR] FROM dim_patron_upsert
    UNION ALL
    SELECT 'patron_history', patron_id, [name, address, membership_date] FROM patron_history
)
SELECT table_name, copies.patron_id, closed.patron_id IS NOT NULL AS erased, count(*) AS row_count,
       sum(if(closed.patron_id IS NULL, list_count(held), 0))::BIGINT AS personal_values
FROM copies LEFT JOIN closed ON copies.patron_id = closed.patron_id
GROUP BY 1, 2, 3
