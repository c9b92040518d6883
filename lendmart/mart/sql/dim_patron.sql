SELECT patron_key, patron_id, name AS patron_name, membership_date
FROM patron_keys LEFT JOIN typed_patrons USING (patron_id)
