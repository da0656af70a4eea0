WITH codes AS (
    SELECT coalesce(failure_code, 'FC-OTHER') AS failure_code, count(*) AS failures,
           avg((epoch_us(downtime_end) - epoch_us(downtime_start)) / 1e6 / 3600)
               FILTER (downtime_end >= downtime_start) AS mttr_hours
    FROM maintenance_logs WHERE event_type IN ('Unplanned', 'Emergency') GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY failure_code))::INT AS failure_code_sk, * FROM codes
UNION ALL SELECT -1, 'UNKNOWN', NULL, NULL
