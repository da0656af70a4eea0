WITH timed AS (
    SELECT *, (epoch_us(downtime_end) - epoch_us(downtime_start)) / 1e6 / 3600 AS hours FROM maintenance_logs
), months AS (
    SELECT machine_id, date_trunc('month', downtime_start)::DATE AS month_start, count(*) AS work_orders,
           count(*) FILTER (event_type IN ('Unplanned', 'Emergency')) AS failures,
           avg((event_type = 'Planned')::INT) AS planned_ratio,
           coalesce(sum(hours) FILTER (event_type = 'Planned' AND hours >= 0), 0) AS planned_hours,
           avg(hours) FILTER (event_type IN ('Unplanned', 'Emergency') AND hours >= 0) AS mttr_hours
    FROM timed GROUP BY ALL
), scheduled AS (
    SELECT *, 22.5 * (
        SELECT count(*) FROM range(month_start, month_start + INTERVAL 1 MONTH, INTERVAL 1 DAY) days(day)
        WHERE isodow(day) <> 7
    ) - planned_hours AS operating_hours
    FROM months
)
SELECT machine_id, month_start, work_orders, failures, planned_ratio, operating_hours,
       operating_hours / nullif(failures, 0) AS mtbf_hours, mttr_hours
FROM scheduled
