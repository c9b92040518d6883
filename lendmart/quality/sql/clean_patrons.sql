SELECT patron_id, strip_space(name) AS name, address, email, phone,
       valid_date(membership_date) AS membership_date
FROM landed_patrons
QUALIFY row_number() OVER (PARTITION BY patron_id ORDER BY row_no) = 1
