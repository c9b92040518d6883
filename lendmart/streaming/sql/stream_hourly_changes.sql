SELECT date_trunc('hour', changed_at) AS hour_start, change_type, count(*) AS changes,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_changes,
       max(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1e6))::BIGINT
           AS max_delay_seconds
FROM (SELECT DISTINCT * FROM loan_changes)
GROUP BY ALL
