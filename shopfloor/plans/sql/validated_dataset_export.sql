WITH cells AS (
    SELECT 'production_orders' AS table_name, [UNPACK(COLUMNS(*)::TEXT)] AS texts,
           actual_end < actual_start OR status NOT IN ('Pending', 'In Progress', 'Complete', 'Cancelled') AS invalid
    FROM production_orders
    UNION ALL SELECT 'quality_inspections', [UNPACK(COLUMNS(*)::TEXT)], defects_found > sample_size FROM quality_inspections
    UNION ALL SELECT 'maintenance_logs', [UNPACK(COLUMNS(*)::TEXT)], downtime_end < downtime_start FROM maintenance_logs
    UNION ALL SELECT 'sensor_readings', [UNPACK(COLUMNS(*)::TEXT)], false FROM sensor_readings
)
SELECT table_name, unnest(['csv', 'json', 'parquet']) AS file_format, count(texts) AS row_count,
       coalesce(sum(len([text FOR text IN texts IF coalesce(text, '') = ''])), 0)::BIGINT AS blank_cells,
       count(*) FILTER (invalid) AS invalid_rows, invalid_rows = 0 AS is_valid
FROM unnest(['production_orders', 'quality_inspections', 'maintenance_logs', 'sensor_readings']) names(table_name)
LEFT JOIN cells USING (table_name) GROUP BY table_name
