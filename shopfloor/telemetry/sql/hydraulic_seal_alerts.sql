WITH first_written AS (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY machine_id, sensor_type, reading_timestamp ORDER BY reading_id) = 1
), trusted AS (
    SELECT * FROM first_written WHERE value NOT IN (-999, 9999)
), days AS (
    SELECT machine_id, reading_timestamp::DATE AS day, stddev_samp(value) AS scatter
    FROM trusted WHERE sensor_type = 'pressure' GROUP BY ALL
)
SELECT later.machine_id, later.day AS alert_date, later.scatter AS pressure_stddev,
       later.scatter / nullif(earlier.scatter, 0) - 1 AS scatter_increase
FROM days later JOIN days earlier ON earlier.machine_id = later.machine_id AND earlier.day = later.day - 7
WHERE round(scatter_increase, 11) > 1
