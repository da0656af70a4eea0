WITH totals AS (
    SELECT count(*) AS work_orders, sum(downtime_minutes) AS minutes, count(DISTINCT m.machine_id) AS maintained
    FROM maintenance_logs w LEFT JOIN machines m ON m.machine_id = w.machine_id WHERE year(downtime_start) = 2026
)
SELECT round(((maintained * 525600 - minutes) / work_orders / 60)::DECIMAL(38, 9), 2)::DOUBLE AS mtbf_hours,
       round((minutes / work_orders / 60)::DECIMAL(38, 9), 2)::DOUBLE AS mttr_hours
FROM totals
