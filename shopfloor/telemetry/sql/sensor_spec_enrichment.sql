SELECT DISTINCT reading_id, machine_id, machine_type_code, line_code, plant_code, sensor_type, value::DOUBLE AS value,
       coalesce(data_quality_score, 1)::DOUBLE AS data_quality_score, value BETWEEN lowest AND highest AS is_within_spec
FROM sensor_readings LEFT JOIN machines USING (machine_id) LEFT JOIN (VALUES
    ('temperature', 20, 65), ('vibration', 0.5, 4.5), ('rpm', 200, 8000), ('pressure', 1500, 3000), ('power', 2, 85),
    ('cutting_force', 200, 2500), ('coolant_flow', 8, 40)
) ranges(sensor_type, lowest, highest) USING (sensor_type)
