WITH audited(table_name, column_name, failed_rows, total_rows) AS (
    SELECT 'production_orders', 'status', count(*) FILTER (
        status NOT IN ('Pending', 'In Progress', 'Complete', 'Cancelled')
    ), count(*) FROM production_orders
    UNION ALL SELECT 'production_orders', 'planned_units',
        count(*) FILTER (planned_units <= 0), count(*) FROM production_orders
    UNION ALL SELECT 'production_orders', 'actual_units',
        count(*) FILTER (actual_units < 0), count(*) FROM production_orders
    UNION ALL SELECT 'production_orders', 'good_units',
        count(*) FILTER (good_units < 0), count(*) FROM production_orders
    UNION ALL SELECT 'production_orders', 'scrap_units',
        count(*) FILTER (scrap_units < 0), count(*) FROM production_orders
    UNION ALL SELECT 'production_orders', 'rework_units',
        count(*) FILTER (rework_units < 0), count(*) FROM production_orders
    UNION ALL SELECT 'production_orders', 'actual_end',
        count(*) FILTER (actual_end < actual_start), count(*) FROM production_orders
    UNION ALL SELECT 'downtime_events', 'event_type',
        count(*) FILTER (event_type NOT IN ('Planned', 'Unplanned', 'Emergency')), count(*) FROM downtime_events
    UNION ALL SELECT 'downtime_events', 'downtime_minutes',
        count(*) FILTER (downtime_minutes < 0), count(*) FROM downtime_events
    UNION ALL SELECT 'downtime_events', 'downtime_end',
        count(*) FILTER (downtime_end < downtime_start), count(*) FROM downtime_events
    UNION ALL SELECT 'maintenance_logs', 'event_type',
        count(*) FILTER (event_type NOT IN ('Planned', 'Unplanned', 'Emergency')), count(*) FROM maintenance_logs
    UNION ALL SELECT 'maintenance_logs', 'downtime_minutes',
        count(*) FILTER (downtime_minutes < 0), count(*) FROM maintenance_logs
    UNION ALL SELECT 'maintenance_logs', 'downtime_end',
        count(*) FILTER (downtime_end < downtime_start), count(*) FROM maintenance_logs
    UNION ALL SELECT 'maintenance_logs', 'repair_cost',
        count(*) FILTER (repair_cost < 0), count(*) FROM maintenance_logs
    UNION ALL SELECT 'sensor_readings', 'sensor_type', count(*) FILTER (
        sensor_type NOT IN ('temperature', 'vibration', 'rpm', 'pressure', 'power', 'cutting_force', 'coolant_flow')
    ), count(*) FROM sensor_readings
    UNION ALL SELECT 'sensor_readings', 'sensor_unit', count(*) FILTER (
        sensor_unit NOT IN ('C', 'mm/s', 'RPM', 'PSI', 'kWh', 'N', 'L/min')
    ), count(*) FROM sensor_readings
    UNION ALL SELECT 'sensor_readings', 'data_quality_score',
        count(*) FILTER (data_quality_score NOT BETWEEN 0 AND 1), count(*) FROM sensor_readings
    UNION ALL SELECT 'quality_inspections', 'inspection_type_code', count(*) FILTER (
        inspection_type_code NOT IN ('FIRST-ARTICLE', 'IN-PROCESS', 'FINAL', 'FUNCTIONAL')
    ), count(*) FROM quality_inspections
    UNION ALL SELECT 'quality_inspections', 'sample_size',
        count(*) FILTER (sample_size < 0), count(*) FROM quality_inspections
    UNION ALL SELECT 'quality_inspections', 'defects_found',
        count(*) FILTER (defects_found < 0 OR defects_found > sample_size), count(*) FROM quality_inspections
    UNION ALL SELECT 'quality_inspections', 'pass_fail',
        count(*) FILTER (pass_fail NOT IN ('P', 'F')), count(*) FROM quality_inspections
    UNION ALL SELECT 'material_movements', 'movement_type', count(*) FILTER (
        movement_type NOT IN ('GOODS_ISSUE', 'GOODS_RECEIPT', 'STOCK_TRANSFER', 'RETURN')
    ), count(*) FROM material_movements
    UNION ALL SELECT 'material_movements', 'qty',
        count(*) FILTER (qty <= 0), count(*) FROM material_movements
    UNION ALL SELECT 'material_movements', 'unit_cost',
        count(*) FILTER (unit_cost < 0), count(*) FROM material_movements
)
SELECT * FROM audited
