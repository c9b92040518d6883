WITH paused AS (
    SELECT patron_id, loan_timestamp,
           loan_timestamp
               - lag(loan_timestamp) OVER (PARTITION BY patron_id ORDER BY loan_timestamp)
               > INTERVAL 30 MINUTE AS after_pause
    FROM typed_loans
    WHERE loan_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY patron_id ORDER BY loan_timestamp)
                  AS visit
    FROM paused
)
SELECT patron_id, min(loan_timestamp) AS visit_start, max(loan_timestamp) AS visit_end,
       count(*) AS total_loans
FROM numbered
GROUP BY patron_id, visit
