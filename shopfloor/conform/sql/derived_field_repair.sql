WITH stops AS (
    SELECT DISTINCT * FROM downtime_events
), cells(table_name, row_id, column_name, stored_value, derived_value) AS (
    SELECT 'downtime_events', event_id, 'downtime_minutes', downtime_minutes::DOUBLE,
           round(((epoch_us(downtime_end) - epoch_us(downtime_start)) / 1e6 / 60)::DECIMAL(38, 9), 2)::DOUBLE
    FROM stops
    UNION ALL
    SELECT 'downtime_events', event_id, 'is_planned', is_planned::INT,
           CASE WHEN event_type = 'Planned' THEN 1 WHEN event_type IN ('Unplanned', 'Emergency') THEN 0 END
    FROM stops
    UNION ALL
    SELECT 'maintenance_logs', work_order_id, 'downtime_minutes', downtime_minutes,
           round(((epoch_us(downtime_end) - epoch_us(downtime_start)) / 1e6 / 60)::DECIMAL(38, 9), 2)::DOUBLE
    FROM maintenance_logs
    UNION ALL
    SELECT 'material_movements', movement_id::TEXT, 'total_cost', total_cost, round(qty::DECIMAL(20, 4) * unit_cost, 4)
    FROM material_movements
)
SELECT * FROM cells WHERE derived_value IS NOT NULL AND stored_value IS DISTINCT FROM derived_value
