-- Patrons with a typed membership date.
SELECT * REPLACE (valid_date(membership_date) AS membership_date) FROM patrons
