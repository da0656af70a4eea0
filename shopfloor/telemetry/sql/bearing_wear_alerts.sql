WITH first_written AS (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY machine_id, sensor_type, reading_timestamp ORDER BY reading_id) = 1
), trusted AS (
    SELECT * FROM first_written WHERE value NOT IN (-999, 9999)
), days AS (
    SELECT machine_id, reading_timestamp::DATE AS day, avg(value) FILTER (sensor_type = 'vibration') AS vibration,
           avg(value) FILTER (sensor_type = 'temperature') AS temperature
    FROM trusted GROUP BY ALL
)
SELECT later.machine_id, later.day AS alert_date, later.vibration / nullif(earlier.vibration, 0) - 1 AS vibration_increase,
       later.temperature - earlier.temperature AS temperature_rise
FROM days later JOIN days earlier ON earlier.machine_id = later.machine_id AND earlier.day = later.day - 7
WHERE earlier.vibration > 0 AND round(vibration_increase, 12) > 0.15 AND temperature_rise > 0
