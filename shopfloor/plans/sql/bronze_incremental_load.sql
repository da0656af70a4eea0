WITH RECURSIVE delivered AS (
    SELECT 'machines' AS table_name, updated_at AS mark, updated_at AS arrival FROM machines
    UNION ALL SELECT 'products', updated_at, updated_at FROM products
    UNION ALL SELECT 'employees', updated_at, updated_at FROM employees
    UNION ALL SELECT 'spare_parts', updated_at, updated_at FROM spare_parts
    UNION ALL SELECT 'pm_schedules', updated_at, updated_at FROM pm_schedules
    UNION ALL SELECT 'production_orders', updated_at, updated_at FROM production_orders
    UNION ALL SELECT 'downtime_events', created_at, created_at FROM downtime_events
    UNION ALL SELECT 'quality_inspections', created_at, created_at FROM quality_inspections
    UNION ALL SELECT 'maintenance_logs', created_at, created_at FROM maintenance_logs
    UNION ALL SELECT 'material_movements', created_at, created_at FROM material_movements
    UNION ALL SELECT 'sensor_readings', reading_timestamp, received_at FROM sensor_readings
), runs(table_name, run_no, mark_before, rows_added, rows_total, mark_after) AS (
    SELECT unnest([
        'machines', 'products', 'employees', 'spare_parts', 'pm_schedules', 'production_orders', 'downtime_events',
        'quality_inspections', 'maintenance_logs', 'material_movements', 'sensor_readings'
    ]), 0, NULL::TIMESTAMPTZ, 0::BIGINT, 0::BIGINT, TIMESTAMPTZ '1970-01-01 00:00:00+00'
    UNION ALL
    SELECT r.table_name, run_no + 1, mark_after, count(mark), rows_total + count(mark), coalesce(max(mark), mark_after)
    FROM runs r LEFT JOIN delivered d ON d.table_name = r.table_name AND mark > mark_after AND arrival < [
        TIMESTAMPTZ '2026-02-01 00:00:00+00', TIMESTAMPTZ '2026-03-01 00:00:00+00', TIMESTAMPTZ 'infinity'
    ][run_no + 1]
    WHERE run_no < 3 GROUP BY r.table_name, run_no, mark_after, rows_total
)
SELECT * EXCLUDE (mark_after) FROM runs WHERE run_no > 0
