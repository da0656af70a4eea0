WITH audited(child_table, child_column, parent_table, checked_rows, orphans) AS (
    SELECT 'production_orders', 'machine_id', 'machines', count(machine_id),
           list(machine_id) FILTER (machine_id NOT IN (SELECT machine_id FROM machines))
    FROM production_orders WHERE machine_id IS NOT NULL
    UNION ALL
    SELECT 'downtime_events', 'machine_id', 'machines', count(machine_id),
           list(machine_id) FILTER (machine_id NOT IN (SELECT machine_id FROM machines))
    FROM downtime_events WHERE machine_id IS NOT NULL
    UNION ALL
    SELECT 'sensor_readings', 'machine_id', 'machines', count(machine_id),
           list(machine_id) FILTER (machine_id NOT IN (SELECT machine_id FROM machines))
    FROM sensor_readings WHERE machine_id IS NOT NULL
    UNION ALL
    SELECT 'quality_inspections', 'machine_id', 'machines', count(machine_id),
           list(machine_id) FILTER (machine_id NOT IN (SELECT machine_id FROM machines))
    FROM quality_inspections WHERE machine_id IS NOT NULL
    UNION ALL
    SELECT 'pm_schedules', 'machine_id', 'machines', count(machine_id),
           list(machine_id) FILTER (machine_id NOT IN (SELECT machine_id FROM machines))
    FROM pm_schedules WHERE machine_id IS NOT NULL
    UNION ALL
    SELECT 'maintenance_logs', 'machine_id', 'machines', count(machine_id),
           list(machine_id) FILTER (machine_id NOT IN (SELECT machine_id FROM machines))
    FROM maintenance_logs WHERE machine_id IS NOT NULL
    UNION ALL
    SELECT 'production_orders', 'operator_id', 'employees', count(operator_id),
           list(operator_id) FILTER (operator_id NOT IN (SELECT employee_id FROM employees))
    FROM production_orders WHERE operator_id IS NOT NULL
    UNION ALL
    SELECT 'downtime_events', 'reported_by', 'employees', count(reported_by),
           list(reported_by) FILTER (reported_by NOT IN (SELECT employee_id FROM employees))
    FROM downtime_events WHERE reported_by IS NOT NULL
    UNION ALL
    SELECT 'quality_inspections', 'inspector_id', 'employees', count(inspector_id),
           list(inspector_id) FILTER (inspector_id NOT IN (SELECT employee_id FROM employees))
    FROM quality_inspections WHERE inspector_id IS NOT NULL
    UNION ALL
    SELECT 'maintenance_logs', 'technician_id', 'employees', count(technician_id),
           list(technician_id) FILTER (technician_id NOT IN (SELECT employee_id FROM employees))
    FROM maintenance_logs WHERE technician_id IS NOT NULL
    UNION ALL
    SELECT 'downtime_events', 'order_id', 'production_orders', count(order_id),
           list(order_id) FILTER (order_id NOT IN (SELECT order_id FROM production_orders))
    FROM downtime_events WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'quality_inspections', 'order_id', 'production_orders', count(order_id),
           list(order_id) FILTER (order_id NOT IN (SELECT order_id FROM production_orders))
    FROM quality_inspections WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'production_orders', 'product_code', 'products', count(product_code),
           list(product_code) FILTER (product_code NOT IN (SELECT product_code FROM products))
    FROM production_orders WHERE product_code IS NOT NULL
    UNION ALL
    SELECT 'quality_inspections', 'defect_type_code', 'defect_types', count(defect_type_code),
           list(defect_type_code) FILTER (defect_type_code NOT IN (SELECT defect_type_code FROM defect_types))
    FROM quality_inspections WHERE defect_type_code IS NOT NULL
    UNION ALL
    SELECT 'maintenance_logs', 'pm_schedule_id', 'pm_schedules', count(pm_schedule_id),
           list(pm_schedule_id) FILTER (pm_schedule_id NOT IN (SELECT pm_schedule_id FROM pm_schedules))
    FROM maintenance_logs WHERE pm_schedule_id IS NOT NULL
    UNION ALL
    SELECT 'material_movements', 'part_code', 'spare_parts', count(part_code),
           list(part_code) FILTER (part_code NOT IN (SELECT part_code FROM spare_parts))
    FROM material_movements WHERE part_code IS NOT NULL
    UNION ALL
    SELECT 'material_movements', 'work_order_id', 'maintenance_logs', count(work_order_id),
           list(work_order_id) FILTER (work_order_id NOT IN (SELECT work_order_id FROM maintenance_logs))
    FROM material_movements WHERE work_order_id IS NOT NULL
)
SELECT * EXCLUDE (orphans), coalesce(len(orphans), 0) AS orphan_rows,
       coalesce(len(list_distinct(orphans)), 0) AS orphan_values
FROM audited
