SELECT loan_id, left(loan_date::VARCHAR, 7) AS loan_month, status,
       count(*) OVER stratum AS stratum_size, stratum_size / ceil(stratum_size / 100) AS weight
FROM typed_loans
WINDOW stratum AS (PARTITION BY year, month, status)
QUALIFY row_number() OVER (stratum ORDER BY sha256(loan_id)) <= ceil(stratum_size / 100)
