WITH first_written AS (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY machine_id, sensor_type, reading_timestamp ORDER BY reading_id) = 1
), trusted AS (
    SELECT * FROM first_written WHERE value NOT IN (-999, 9999)
), hours AS (
    SELECT machine_id, date_trunc('hour', reading_timestamp) AS hour_start,
           max(value) FILTER (sensor_type = 'cutting_force') AS force,
           avg(value) FILTER (sensor_type = 'vibration') AS vibration
    FROM trusted GROUP BY ALL
)
SELECT machine_id, this.hour_start, this.force / avg(earlier.force) - 1 AS force_increase,
       this.vibration / avg(earlier.vibration) - 1 AS vibration_increase
FROM hours this JOIN hours earlier USING (machine_id)
WHERE earlier.hour_start < this.hour_start AND earlier.hour_start >= this.hour_start - INTERVAL 168 HOUR
GROUP BY machine_id, this.hour_start, this.force, this.vibration
HAVING avg(earlier.force) > 0 AND avg(earlier.vibration) > 0
    AND round(force_increase, 11) > 0.25 AND round(vibration_increase, 11) > 0.1
