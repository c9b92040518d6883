WITH stored AS (
    SELECT loan_id, unnest([1, 2, 3, 4]) AS step FROM loans
    UNION ALL
    SELECT loan_id, unnest([2, 3])
    FROM (SELECT DISTINCT * FROM loan_changes WHERE change_type = 'insert')
),
steps (step, write_mode) AS (VALUES (1, 'replace'), (2, 'append'), (3, 'fail'), (4, 'replace'))
SELECT step, write_mode, write_mode <> 'fail' AS written, count(loan_id) AS row_count,
       count(DISTINCT loan_id) AS distinct_loans
FROM steps LEFT JOIN stored USING (step)
GROUP BY ALL
