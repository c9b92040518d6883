WITH members AS (
    SELECT patron_id, date_trunc('month', membership_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM typed_patrons
)
SELECT cohort_month, date_diff('month', cohort_month, loan_date)::INT AS months_since, cohort_size,
       count(DISTINCT patron_id) AS active_patrons, active_patrons / cohort_size AS retention
FROM loans_to_date JOIN members USING (patron_id)
WHERE loan_date >= cohort_month
GROUP BY 1, 2, 3
