WITH RECURSIVE contacts AS (
    SELECT patron_id, 'email ' || full_lower(address) AS contact
    FROM (SELECT patron_id, strip_space(email) AS address FROM patrons)
    WHERE address <> ''
    UNION ALL
    SELECT patron_id, 'phone ' || digits
    FROM (SELECT patron_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM patrons)
    WHERE length(digits) >= 7
),
links AS (
    SELECT a.patron_id, b.patron_id AS other_id
    FROM contacts AS a JOIN contacts AS b USING (contact)
),
reached AS (
    SELECT patron_id, patron_id AS other_id FROM patrons
    UNION
    SELECT reached.patron_id, links.other_id
    FROM reached JOIN links ON links.patron_id = reached.other_id
)
SELECT patron_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
