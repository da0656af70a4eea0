SELECT row_number() OVER (ORDER BY reading_timestamp DESC, reading_id DESC) AS row_no, reading_id, machine_id,
       sensor_type, reading_timestamp, value::DOUBLE AS value, count(*) OVER () AS total_rows
FROM (SELECT DISTINCT * FROM sensor_readings WHERE is_anomaly_flagged) QUALIFY row_no <= 50
