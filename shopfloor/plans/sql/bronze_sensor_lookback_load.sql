WITH first_run AS (
    SELECT *, 1 AS run_no FROM sensor_readings WHERE received_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'
), two_runs AS (
    FROM first_run UNION ALL
    SELECT *, 2 FROM sensor_readings WHERE received_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'
        AND coalesce(reading_timestamp > (SELECT max(reading_timestamp) - INTERVAL 48 HOUR FROM first_run), true)
), three_runs AS (
    FROM two_runs UNION ALL
    SELECT *, 3 FROM sensor_readings
    WHERE coalesce(reading_timestamp > (SELECT max(reading_timestamp) - INTERVAL 48 HOUR FROM two_runs), true)
)
SELECT reading_id, machine_id, sensor_type, value::DOUBLE AS value, reading_timestamp, min(run_no) AS run_no
FROM three_runs GROUP BY ALL
