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
SELECT machine_id, product_code, sum(actual_units)::BIGINT AS gross_units, sum(runs.good_units)::BIGINT AS good_units,
       sum(run_sec) / 3600 AS run_hours, sum(runs.good_units) / nullif(run_hours, 0) AS good_per_run_hour,
       sum(runs.good_units) / nullif(sum(planned_units), 0) AS throughput_vs_plan,
       3600 * run_hours / nullif(gross_units, 0) AS actual_cycle_sec,
       cycle_sec / nullif(actual_cycle_sec, 0) AS cycle_efficiency, actual_cycle_sec - cycle_sec AS cycle_variance_sec
FROM runs WHERE COLUMNS(['cycle_sec', 'actual_units', 'good_units']) IS NOT NULL
GROUP BY machine_id, product_code, cycle_sec
