WITH current_employees AS (
    SELECT DISTINCT * FROM employees
    WHERE (employee_id, updated_at) IN (SELECT employee_id, max(updated_at) FROM employees GROUP BY 1)
), machine_keys AS (
    SELECT machine_id, (row_number() OVER (ORDER BY machine_id))::INT AS machine_key FROM machines
), costed_work AS (
    SELECT w.*, coalesce((
        SELECT sum(CASE m.movement_type WHEN 'GOODS_ISSUE' THEN m.total_cost WHEN 'RETURN' THEN -m.total_cost END)
        FROM material_movements m WHERE m.work_order_id = w.work_order_id
    ), 0) AS parts_cost
    FROM maintenance_logs w
)
SELECT work_order_id AS log_id, strftime(downtime_start, '%Y%m%d')::INT AS date_key, machine_key,
       md5(employee_id || '@' || epoch_us(e.updated_at)) AS technician_key, employee_id AS technician_id,
       downtime_minutes::DOUBLE AS downtime_minutes,
       CASE WHEN event_type = 'Planned' THEN 'PREVENTIVE'
            WHEN event_type IN ('Unplanned', 'Emergency') THEN 'BREAKDOWN' END AS maintenance_type,
       parts_cost::DOUBLE AS parts_cost
FROM costed_work w LEFT JOIN machine_keys USING (machine_id)
LEFT JOIN current_employees e ON employee_id = w.technician_id
