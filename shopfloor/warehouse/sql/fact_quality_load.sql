WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), current_products AS (
    SELECT DISTINCT * FROM products
    WHERE (product_code, updated_at) IN (SELECT product_code, max(updated_at) FROM products GROUP BY 1)
), current_employees AS (
    SELECT DISTINCT * FROM employees
    WHERE (employee_id, updated_at) IN (SELECT employee_id, max(updated_at) FROM employees GROUP BY 1)
), machine_keys AS (
    SELECT machine_id, (row_number() OVER (ORDER BY machine_id))::INT AS machine_key FROM machines
)
SELECT inspection_id, strftime(inspection_timestamp, '%Y%m%d')::INT AS date_key, machine_key,
       md5(p.product_code || '@' || epoch_us(p.updated_at)) AS product_key, p.product_code AS product_id,
       md5(employee_id || '@' || epoch_us(e.updated_at)) AS inspector_key, employee_id AS inspector_id,
       defect_type_code, pass_fail = 'P' AS inspection_passed
FROM quality_inspections i LEFT JOIN machine_keys USING (machine_id) LEFT JOIN current_orders o USING (order_id)
LEFT JOIN current_products p ON p.product_code = o.product_code
LEFT JOIN current_employees e ON employee_id = i.inspector_id
