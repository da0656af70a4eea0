WITH machine_keys AS (
    SELECT machine_id, (row_number() OVER (ORDER BY machine_id))::INT AS machine_key FROM machines
), first_run AS (
    FROM sensor_readings WHERE received_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'
), two_runs AS (
    FROM first_run UNION FROM sensor_readings WHERE received_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'
        AND coalesce(reading_timestamp > (SELECT max(reading_timestamp) FROM first_run), true)
), three_runs AS (
    FROM two_runs UNION FROM sensor_readings
    WHERE coalesce(reading_timestamp > (SELECT max(reading_timestamp) FROM two_runs), true)
)
SELECT reading_id, strftime(reading_timestamp, '%Y%m%d')::INT AS date_key,
       strftime(reading_timestamp, '%H%M')::INT AS time_key, machine_key, sensor_type, value::DOUBLE AS reading_value,
       reading_timestamp
FROM three_runs LEFT JOIN machine_keys USING (machine_id)
