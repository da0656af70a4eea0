WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), first_written AS (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY machine_id, sensor_type, reading_timestamp ORDER BY reading_id) = 1
), trusted AS (
    SELECT * FROM first_written WHERE value NOT IN (-999, 9999)
), conditions AS (
    SELECT order_id, machine_id, sensor_type, avg(value) AS x FROM current_orders JOIN trusted USING (machine_id)
    WHERE status = 'Complete' AND reading_timestamp >= actual_start AND reading_timestamp < actual_end GROUP BY ALL
), defects AS (
    SELECT order_id, sum(defects_found) / sum(sample_size) AS y FROM quality_inspections WHERE sample_size > 0 GROUP BY ALL
)
SELECT machine_type_code, sensor_type, count(*) AS order_count, avg(y) AS mean_defect_rate,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM conditions JOIN defects USING (order_id) JOIN machines USING (machine_id) GROUP BY ALL
