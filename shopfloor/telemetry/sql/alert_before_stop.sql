WITH stops AS (
    SELECT DISTINCT * FROM downtime_events
), alerts AS (
    SELECT machine_id, reading_timestamp, max(r.reading_id) AS reading_id,
           arg_max(sensor_type, r.reading_id) AS sensor_type
    FROM sensor_readings r WHERE is_anomaly_flagged GROUP BY 1, 2
)
SELECT event_id, stops.machine_id, downtime_start, reading_id, sensor_type, reading_timestamp AS alert_timestamp,
       (epoch_us(downtime_start) - epoch_us(reading_timestamp)) / 1e6 / 60 AS lead_minutes
FROM stops ASOF LEFT JOIN alerts ON alerts.machine_id = stops.machine_id AND reading_timestamp < downtime_start
WHERE NOT is_planned
