WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), first_written AS (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY machine_id, sensor_type, reading_timestamp ORDER BY reading_id) = 1
), trusted AS (
    SELECT * FROM first_written WHERE value NOT IN (-999, 9999)
)
SELECT order_id, sensor_type, count(*) AS reading_count, count(*) FILTER (is_anomaly_flagged) AS flagged_count,
       min(value)::DOUBLE AS min_value, avg(value) AS mean_value, max(value)::DOUBLE AS max_value
FROM current_orders JOIN trusted USING (machine_id)
WHERE reading_timestamp >= actual_start AND reading_timestamp < coalesce(actual_end, TIMESTAMPTZ '2026-04-01 00:00:00+00')
GROUP BY ALL
