-- A loan opens a spell unless one that was made on an earlier day still covers its first day.
WITH covered AS (
    SELECT patron_id, loan_date,
           greatest(least(coalesce(return_date, loan_date + 60), DATE '2025-10-20'), loan_date)
               AS last_day
    FROM loans_to_date
),
openings AS (
    SELECT DISTINCT patron_id, loan_date AS spell_start
    FROM covered AS loan
    WHERE NOT EXISTS (
        SELECT 1 FROM covered
        WHERE patron_id = loan.patron_id AND loan_date < loan.loan_date
          AND last_day >= loan.loan_date
    )
)
SELECT covered.patron_id, spell_start, max(last_day) AS spell_end, count(*) AS total_loans
FROM covered
ASOF JOIN openings ON covered.patron_id = openings.patron_id AND loan_date >= spell_start
GROUP BY ALL
