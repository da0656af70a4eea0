WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), first_written AS (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY machine_id, sensor_type, reading_timestamp ORDER BY reading_id) = 1
), trusted AS (
    SELECT * FROM first_written WHERE value NOT IN (-999, 9999)
), drawn AS (
    SELECT *, NOT EXISTS (
        FROM current_orders o
        WHERE o.machine_id = trusted.machine_id AND actual_start <= reading_timestamp AND reading_timestamp < actual_end
    ) AS idle
    FROM trusted WHERE sensor_type = 'power'
)
SELECT machine_id, reading_timestamp::DATE AS reading_date, sum(value)::DOUBLE AS total_kwh,
       sum(if(idle, value, 0))::DOUBLE AS idle_kwh, idle_kwh / nullif(total_kwh, 0) AS idle_share
FROM drawn GROUP BY 1, 2
