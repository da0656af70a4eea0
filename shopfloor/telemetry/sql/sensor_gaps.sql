WITH steps AS (
    SELECT machine_id, sensor_type,
           lag(reading_timestamp) OVER (PARTITION BY machine_id, sensor_type ORDER BY reading_timestamp) AS gap_start,
           reading_timestamp AS gap_end
    FROM sensor_readings
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds FROM steps WHERE gap_seconds > 300
