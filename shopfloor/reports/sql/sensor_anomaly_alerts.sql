SELECT reading_id, machine_id, machine_name, line_code, plant_code, sensor_type, sensor_unit, value::DOUBLE AS value,
       reading_timestamp, data_quality_score::DOUBLE AS data_quality_score, (row_number() OVER sensor)::INT AS recency_rank
FROM (SELECT DISTINCT * FROM sensor_readings) JOIN machines USING (machine_id)
WHERE is_anomaly_flagged AND reading_timestamp >= TIMESTAMPTZ '2026-03-31 00:00:00+00'
WINDOW sensor AS (PARTITION BY machine_id, sensor_type ORDER BY reading_timestamp DESC, reading_id DESC)
