WITH days AS (
    SELECT machine_id, DATE '2025-12-01' + unnest(range(121))::INT AS as_of_date FROM machines
), windows AS (
    SELECT *, greatest(as_of_date - window_days + 1, DATE '2025-12-01') AS opens,
           len([day FOR day IN generate_series(opens, as_of_date, INTERVAL 1 DAY) IF isodow(day) <> 7]) AS working_days
    FROM (SELECT *, unnest([30, 90]) AS window_days FROM days)
)
SELECT windows.machine_id, as_of_date, window_days, count(*) FILTER (event_type IN ('Unplanned', 'Emergency')) AS failures,
       22.5 * working_days - coalesce(
           sum((epoch_us(downtime_end) - epoch_us(downtime_start)) / 1e6 / 3600)
               FILTER (event_type = 'Planned' AND downtime_end >= downtime_start), 0
       ) AS operating_hours,
       operating_hours / nullif(failures, 0) AS mtbf_hours
FROM windows
LEFT JOIN maintenance_logs w ON w.machine_id = windows.machine_id AND downtime_start::DATE BETWEEN opens AND as_of_date
GROUP BY windows.machine_id, as_of_date, window_days, working_days
