WITH judged AS (
    SELECT DISTINCT reading_id, machine_id, sensor_type, value::DOUBLE AS value, concat_ws(',',
        if(reading_timestamp > received_at + INTERVAL 5 MINUTE, 'future_timestamp', NULL),
        if(value < lowest OR value > highest, 'out_of_range', NULL),
        if(machine_id NOT IN (SELECT machine_id FROM machines), 'unknown_machine', NULL),
        if(lowest IS NULL, 'unknown_type', NULL)
    ) AS reasons
    FROM sensor_readings LEFT JOIN (VALUES
        ('temperature', 5, 95), ('vibration', 0, 12), ('rpm', 0, 9500), ('pressure', 500, 3800), ('power', 0, 120),
        ('cutting_force', 0, 3500), ('coolant_flow', 0, 60)
    ) ranges(sensor_type, lowest, highest) USING (sensor_type)
)
SELECT * FROM judged WHERE reasons <> ''
