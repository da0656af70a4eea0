WITH outcomes(check_no, table_name, expectation_type, column_name, failed_count, total_count) AS (
    SELECT 1, 'downtime_events', 'not_null', 'reason_code', count(*) - count(reason_code), count(*) FROM downtime_events
    UNION ALL SELECT 2, 'downtime_events', 'unique', 'event_id', count(*) FILTER (holders > 1), count(*)
        FROM (SELECT count(*) OVER (PARTITION BY event_id) AS holders FROM downtime_events)
    UNION ALL SELECT 3, 'downtime_events', 'in_set', 'event_type',
        count(*) FILTER (event_type NOT IN ('Planned', 'Unplanned', 'Emergency')), count(event_type) FROM downtime_events
    UNION ALL SELECT 4, 'production_orders', 'unique', 'erp_order_id', count(*) FILTER (holders > 1), count(*)
        FROM (SELECT count(*) OVER (PARTITION BY erp_order_id) AS holders FROM production_orders)
    UNION ALL SELECT 5, 'production_orders', 'in_set', 'status',
        count(*) FILTER (status NOT IN ('Pending', 'In Progress', 'Complete', 'Cancelled')), count(status)
        FROM production_orders
    UNION ALL SELECT 6, 'sensor_readings', 'not_null', 'value', count(*) - count(value), count(*) FROM sensor_readings
    UNION ALL SELECT 7, 'sensor_readings', 'unique', 'reading_id', count(*) FILTER (holders > 1), count(*)
        FROM (SELECT count(*) OVER (PARTITION BY reading_id) AS holders FROM sensor_readings)
    UNION ALL SELECT 8, 'sensor_readings', 'between', 'data_quality_score',
        count(*) FILTER (data_quality_score NOT BETWEEN 0 AND 1), count(data_quality_score) FROM sensor_readings
    UNION ALL SELECT 9, 'sensor_readings', 'not_null', 'line_code', count(*), count(*) FROM sensor_readings
)
SELECT check_no, table_name, expectation_type, column_name, failed_count = 0 AND check_no <> 9 AS success,
       failed_count, total_count
FROM outcomes
