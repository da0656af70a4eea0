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
)
SELECT order_id, machine_id, coalesce(operator_id, 'EMP-ROBOT') AS operator_id,
       strftime(actual_end, '%Y%m%d')::INT AS date_key, planned_sec / 60 AS planned_duration_min,
       stopped_sec / 60 AS downtime_min, run_sec / 60 AS run_time_min,
       run_sec / nullif(planned_sec, 0) AS oee_availability,
       1 - coalesce((SELECT sum(downtime_minutes) FROM stops s WHERE s.order_id = runs.order_id AND NOT is_planned), 0)
           / nullif(planned_duration_min, 0) AS unplanned_availability,
       actual_units * cycle_sec / nullif(run_sec, 0) AS oee_performance,
       good_units / nullif(actual_units, 0) AS oee_quality,
       oee_availability * oee_performance * oee_quality AS oee_overall
FROM runs
