WITH first_written AS (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY machine_id, sensor_type, reading_timestamp ORDER BY reading_id) = 1
), trusted AS (
    SELECT * FROM first_written WHERE value NOT IN (-999, 9999)
)
SELECT machine_id, sensor_type, date_trunc('hour', reading_timestamp) AS hour_start, count(*) AS reading_count,
       count(*) FILTER (is_anomaly_flagged) AS flagged_count, min(value)::DOUBLE AS min_value,
       max(value)::DOUBLE AS max_value, avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM trusted GROUP BY ALL
