WITH judged AS (
    SELECT data_set, table_name, row_count, count(*) FILTER (violations > 0)::INT AS failed
    FROM rule_violations
    GROUP BY ALL
),
queued AS (
    SELECT *, coalesce(sum(failed) OVER earlier, 0) = 0 AS reached
    FROM judged
    WINDOW earlier AS (
        PARTITION BY data_set ORDER BY list_position(['books', 'patrons', 'loans'], table_name)
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT data_set, table_name,
       if(reached, if(failed = 0, 'passed', 'failed'), 'not_run') AS verdict,
       if(reached, failed, NULL) AS failed_rules, if(reached, row_count, NULL) AS row_count
FROM queued
