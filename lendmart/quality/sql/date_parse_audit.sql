WITH parsed AS (
    SELECT table_name, column_name, value,
           if(column_name = 'loan_timestamp', valid_timestamp(value)::DATE, valid_date(value))
               AS day
    FROM landed_cells
    WHERE column_name LIKE '%_date' OR column_name = 'loan_timestamp'
)
SELECT table_name, column_name, count(*) - count(value) AS null_count, count(day) AS valid_count,
       count(value) - count(day) AS invalid_count, min(day) AS earliest, max(day) AS latest,
       first(value ORDER BY copies DESC, value) FILTER (day IS NULL AND value IS NOT NULL)
           AS commonest_invalid
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, value) AS copies FROM parsed)
GROUP BY ALL
