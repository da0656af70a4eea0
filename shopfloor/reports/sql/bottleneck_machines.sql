WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), made AS (
    SELECT machine_id, machine_name, line_code, actual_start::DATE AS day, sum(planned_units) AS planned,
           sum(actual_units) AS actual, sum(good_units) AS good, sum(scrap_units) AS scrapped
    FROM current_orders JOIN machines USING (machine_id) GROUP BY ALL
), lost AS (
    SELECT machine_id, downtime_start::DATE AS day, sum(downtime_minutes) AS minutes FROM maintenance_logs GROUP BY ALL
), machine_days AS (
    SELECT made.*, coalesce(minutes, 0) AS downtime, greatest(0, 1 - downtime / 1440) AS availability,
           if(planned > 0, actual / planned, 0) AS performance, if(actual > 0, good / actual, 0) AS quality
    FROM made LEFT JOIN lost USING (machine_id, day)
)
SELECT machine_name, line_code,
       avg(round((100 * availability * performance * quality)::DECIMAL(38, 9), 2)::DOUBLE) AS avg_oee,
       avg(round((100 * availability)::DECIMAL(38, 9), 2)::DOUBLE) AS avg_availability,
       avg(round((100 * performance)::DECIMAL(38, 9), 2)::DOUBLE) AS avg_performance,
       avg(round((100 * quality)::DECIMAL(38, 9), 2)::DOUBLE) AS avg_quality
FROM machine_days WHERE day >= DATE '2026-03-02' GROUP BY machine_name, line_code
ORDER BY round(avg_oee, 9) NULLS LAST, machine_name, line_code LIMIT 5
