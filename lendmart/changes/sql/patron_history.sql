WITH states AS (
    SELECT patron_id, NULL::TIMESTAMP AS moment, [name, address, membership_date] AS details
    FROM patrons
    UNION ALL
    SELECT patron_id, changed_at, if(change_type = 'delete', NULL, [name, address, membership_date])
    FROM patron_changes
    QUALIFY row_number() OVER (PARTITION BY patron_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM states
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY patron_id ORDER BY moment NULLS FIRST)
)
SELECT patron_id, (count(details) OVER in_time)::INT AS version_no, details[1] AS name,
       details[2] AS address, details[3] AS membership_date, moment AS valid_from,
       lead(moment) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW in_time AS (PARTITION BY patron_id ORDER BY moment NULLS FIRST)
QUALIFY details IS NOT NULL
