WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), current_products AS (
    SELECT DISTINCT * FROM products
    WHERE (product_code, updated_at) IN (SELECT product_code, max(updated_at) FROM products GROUP BY 1)
), keys(table_name, key_name, key) AS (
    SELECT 'machines', 'scada_tag_name', scada_tag_name FROM machines
    UNION ALL SELECT 'machines', 'asset_tag_number', asset_tag_number FROM machines
    UNION ALL SELECT 'products', 'erp_material_code', erp_material_code FROM current_products
    UNION ALL SELECT 'production_orders', 'erp_order_id', erp_order_id FROM current_orders
    UNION ALL SELECT 'downtime_events', 'event_id', event_id FROM downtime_events
    UNION ALL SELECT 'sensor_readings', 'primary', (reading_id, epoch_us(reading_timestamp))::TEXT FROM sensor_readings
    UNION ALL SELECT 'sensor_readings', 'sensor_instant', (machine_id, sensor_type, epoch_us(reading_timestamp))::TEXT
        FROM sensor_readings
), per_key AS (
    SELECT *, count(*) AS holders FROM keys GROUP BY ALL
)
SELECT table_name, key_name, coalesce(sum(holders), 0)::BIGINT AS total_rows,
       coalesce(sum(holders) FILTER (key IS NULL), 0)::BIGINT AS null_rows,
       count(key) FILTER (holders > 1) AS repeated_keys, total_rows - null_rows - count(key) AS surplus_rows
FROM (VALUES
    ('machines', 'scada_tag_name'), ('machines', 'asset_tag_number'), ('products', 'erp_material_code'),
    ('production_orders', 'erp_order_id'), ('downtime_events', 'event_id'), ('sensor_readings', 'primary'),
    ('sensor_readings', 'sensor_instant')
) names(table_name, key_name) LEFT JOIN per_key USING (table_name, key_name)
GROUP BY table_name, key_name
