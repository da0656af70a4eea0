WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), first_written AS (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY machine_id, sensor_type, reading_timestamp ORDER BY reading_id) = 1
), trusted AS (
    SELECT * FROM first_written WHERE value NOT IN (-999, 9999)
), charged AS (
    SELECT order_id, value FROM current_orders JOIN trusted USING (machine_id)
    WHERE sensor_type = 'power' AND reading_timestamp >= actual_start AND reading_timestamp < actual_end
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY actual_start DESC, order_id DESC) = 1
)
SELECT order_id, machine_id, count(value) AS reading_count, sum(value)::DOUBLE AS energy_kwh,
       energy_kwh / if(good_units > 0, good_units, NULL) AS kwh_per_good_unit,
       0.12 * kwh_per_good_unit AS cost_per_good_unit
FROM current_orders LEFT JOIN charged USING (order_id) WHERE actual_end > actual_start
GROUP BY order_id, machine_id, good_units
