WITH newest AS (
    SELECT DISTINCT * FROM shipments
    WHERE (shipment_id, updated_at) IN (SELECT shipment_id, max(updated_at) FROM shipments GROUP BY 1)
), orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), first_written AS (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY machine_id, sensor_type, reading_timestamp ORDER BY reading_id) = 1
), lots AS (
    SELECT order_id, machine_id, operator_id, shift_code,
           (SELECT count(*) FROM quality_inspections q WHERE q.order_id = o.order_id) AS inspections,
           (SELECT count(*) FROM quality_inspections q WHERE q.order_id = o.order_id AND pass_fail = 'F')
               AS failed_inspections,
           (SELECT coalesce(sum(defects_found), 0) FROM quality_inspections q JOIN defect_types USING (defect_type_code)
            WHERE q.order_id = o.order_id AND is_customer_escape_risk)::BIGINT AS escape_defects,
           (SELECT max(reading_timestamp) FROM first_written r
            WHERE r.machine_id = o.machine_id AND sensor_type = 'vibration' AND value > 7.1 AND value <> 9999
                AND reading_timestamp >= actual_start AND reading_timestamp < actual_end) AS hold_at
    FROM orders o
)
SELECT shipment_id, customer_id, s.order_id, lots.order_id IS NOT NULL AS is_traced, lots.* EXCLUDE (order_id),
       CASE WHEN lots.order_id IS NOT NULL THEN hold_at IS NOT NULL AND NOT EXISTS (
           FROM quality_inspections q WHERE q.order_id = s.order_id AND pass_fail = 'P'
               AND inspection_timestamp > hold_at AND inspection_timestamp < shipped_at
       ) END AS hold_open
FROM newest s LEFT JOIN lots ON lots.order_id = s.order_id WHERE s.status <> 'Cancelled'
