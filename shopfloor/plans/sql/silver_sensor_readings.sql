SELECT DISTINCT reading_id, machine_id, sensor_type, value::DOUBLE AS value, reading_timestamp, is_anomaly_flagged
FROM sensor_readings
