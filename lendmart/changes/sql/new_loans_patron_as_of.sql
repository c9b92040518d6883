WITH states AS (
    SELECT patron_id, changed_at, change_id, change_type <> 'delete' AS active, name, address
    FROM patron_changes
    UNION ALL
    SELECT patron_id, TIMESTAMP '-infinity', 0, true, name, address FROM patrons
)
SELECT loan.change_id, loan_id, loan.patron_id,
       CASE active WHEN true THEN 'active' WHEN false THEN 'closed' ELSE 'unknown' END
           AS patron_state,
       if(active, name, NULL) AS patron_name, if(active, address, NULL) AS address
FROM loan_changes AS loan
LEFT JOIN states ON states.patron_id = loan.patron_id AND states.changed_at <= loan.changed_at
WHERE change_type = 'insert'
QUALIFY row_number() OVER (
    PARTITION BY loan.change_id ORDER BY states.changed_at DESC, states.change_id DESC
) = 1
