SELECT machine_id, sensor_type, reading_id, reading_timestamp, value::DOUBLE AS value, sensor_unit, is_anomaly_flagged,
       coalesce(data_quality_score, 1)::DOUBLE AS data_quality_score
FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY machine_id, sensor_type ORDER BY reading_timestamp DESC, reading_id DESC) = 1
