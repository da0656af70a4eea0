WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), models(model, row_count, first_day, last_day) AS (
    SELECT 'fact_production', count(*), min(actual_start)::DATE, max(actual_start)::DATE FROM current_orders
    UNION ALL SELECT 'fact_sensor_readings', count(DISTINCT reading_id), min(reading_timestamp)::DATE,
        max(reading_timestamp)::DATE FROM sensor_readings
    UNION ALL SELECT 'fact_quality', count(*), min(inspection_timestamp)::DATE, max(inspection_timestamp)::DATE
        FROM quality_inspections
    UNION ALL SELECT 'fact_maintenance', count(*), min(downtime_start)::DATE, max(downtime_start)::DATE
        FROM maintenance_logs
    UNION ALL SELECT 'fact_inventory', count(*), min(movement_date), max(movement_date) FROM material_movements
    UNION ALL SELECT 'dim_machine', count(*), NULL, NULL FROM machines
    UNION ALL SELECT 'dim_product', count(DISTINCT product_code), NULL, NULL FROM products
    UNION ALL SELECT 'dim_employee', count(DISTINCT employee_id), NULL, NULL FROM employees
    UNION ALL SELECT 'dim_item', count(*), NULL, NULL FROM spare_parts
    UNION ALL SELECT *, NULL, NULL
        FROM (VALUES ('dim_date', 3654), ('dim_time', 1440), ('dim_shift', 3), ('dim_customer', 3), ('dim_supplier', 3))
)
SELECT model, row_count, strftime(first_day, '%Y%m%d')::INT AS first_date_key,
       strftime(last_day, '%Y%m%d')::INT AS last_date_key
FROM models
