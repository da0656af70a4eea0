WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), current_products AS (
    SELECT DISTINCT * FROM products
    WHERE (product_code, updated_at) IN (SELECT product_code, max(updated_at) FROM products GROUP BY 1)
), stops AS (
    SELECT DISTINCT * FROM downtime_events
), runs AS (
    SELECT o.*, p.standard_cycle_time_sec AS cycle_sec,
           coalesce(epoch_us(planned_end) - epoch_us(planned_start), 27000000000) * 0.000001 AS planned_sec,
           60 * coalesce(minutes, 0) AS stopped_sec, planned_sec - stopped_sec AS run_sec
    FROM current_orders o LEFT JOIN current_products p USING (product_code)
    LEFT JOIN (SELECT order_id, sum(downtime_minutes) AS minutes FROM stops GROUP BY ALL) USING (order_id)
    WHERE status = 'Complete'
), months AS (
    SELECT machine_id, date_trunc('month', actual_end)::DATE AS month_start, sum(run_sec) / 3600 AS operating_hours,
           sum(actual_units * cycle_sec) / 3600 AS standard_hours,
           sum((epoch_us(actual_end) - epoch_us(actual_start)) / 1e6) / 3600 AS worked_hours
    FROM runs WHERE cycle_sec IS NOT NULL AND actual_units IS NOT NULL AND actual_end > actual_start GROUP BY ALL
), scheduled AS (
    SELECT *, 22.5 * (
        SELECT count(*) FROM range(month_start, month_start + INTERVAL 1 MONTH, INTERVAL 1 DAY) days(day)
        WHERE isodow(day) <> 7
    ) AS hours
    FROM months
)
SELECT machine_id, month_start, operating_hours, hours::DOUBLE AS available_hours, operating_hours / hours AS utilization,
       standard_hours, worked_hours, standard_hours / worked_hours AS labor_efficiency
FROM scheduled
