WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), current_products AS (
    SELECT DISTINCT * FROM products
    WHERE (product_code, updated_at) IN (SELECT product_code, max(updated_at) FROM products GROUP BY 1)
), running AS (
    SELECT *, (epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(actual_start)) / 1e6 AS seconds
    FROM current_orders WHERE status = 'In Progress'
)
SELECT order_id, machine_id, machine_name, machine_type_code, line_code, plant_code, product_code, product_name,
       product_family, standard_cycle_time_sec::DOUBLE AS standard_cycle_time_sec, shift_code, operator_id,
       planned_start, actual_start, planned_units, actual_units, good_units, scrap_units, rework_units,
       round((seconds / 60)::DECIMAL(38, 9), 2)::DOUBLE AS elapsed_minutes,
       round((good_units / if(actual_units > 0, actual_units, NULL))::DECIMAL(38, 9), 5)::DOUBLE AS oee_quality_realtime,
       round((3600.0 * good_units / if(good_units > 0 AND seconds > 0, seconds, NULL))::DECIMAL(38, 9), 4)::DOUBLE
           AS throughput_rate_per_hr_realtime
FROM running JOIN machines USING (machine_id) JOIN current_products USING (product_code)
