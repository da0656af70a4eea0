WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), delivered AS (
    SELECT 'machines' AS table_name, machine_id AS id, updated_at AS mark FROM machines
    UNION ALL SELECT 'products', product_code, updated_at FROM products
    UNION ALL SELECT 'employees', employee_id, updated_at FROM employees
    UNION ALL SELECT 'defect_types', defect_type_code, TIMESTAMPTZ 'infinity' FROM defect_types
    UNION ALL SELECT 'spare_parts', part_code, updated_at FROM spare_parts
    UNION ALL SELECT 'pm_schedules', pm_schedule_id::TEXT, updated_at FROM pm_schedules
    UNION ALL SELECT 'production_orders', order_id, updated_at FROM production_orders
    UNION ALL SELECT 'downtime_events', event_id, created_at FROM downtime_events
    UNION ALL SELECT 'quality_inspections', inspection_id, created_at FROM quality_inspections
    UNION ALL SELECT 'maintenance_logs', work_order_id, created_at FROM maintenance_logs
    UNION ALL SELECT 'material_movements', movement_id::TEXT, created_at FROM material_movements
    UNION ALL SELECT 'sensor_readings', reading_id::TEXT, reading_timestamp FROM sensor_readings
), loaded AS (
    SELECT names.table_name, count(id) AS all_rows, count(DISTINCT id) AS ids
    FROM unnest([
        'machines', 'products', 'employees', 'defect_types', 'spare_parts', 'pm_schedules', 'production_orders',
        'downtime_events', 'quality_inspections', 'maintenance_logs', 'material_movements', 'sensor_readings'
    ]) names(table_name)
    LEFT JOIN delivered ON delivered.table_name = names.table_name AND mark > TIMESTAMPTZ '1970-01-01 00:00:00+00'
    GROUP BY ALL
), counts AS (
    SELECT 'bronze' AS layer, table_name, all_rows AS row_count FROM loaded
    UNION ALL SELECT 'silver', table_name, ids FROM loaded
    UNION ALL SELECT 'gold', 'fct_daily_machine_oee', count(DISTINCT (machine_id, actual_start::DATE))
    FROM current_orders WHERE actual_start IS NOT NULL AND updated_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
)
SELECT *, row_count AS rerun_row_count FROM counts
