SELECT row_number() OVER (ORDER BY reading_timestamp DESC, reading_id DESC) AS row_no, reading_id, machine_id,
       reading_timestamp, value::DOUBLE AS value, count(*) OVER () AS total_rows
FROM (SELECT DISTINCT * FROM sensor_readings)
WHERE sensor_type = 'vibration' AND reading_timestamp >= TIMESTAMPTZ '2026-01-15 00:00:00+00'
    AND reading_timestamp < TIMESTAMPTZ '2026-02-15 00:00:00+00'
QUALIFY row_no BETWEEN 101 AND 150
