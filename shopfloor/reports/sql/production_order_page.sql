WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
)
SELECT row_number() OVER (ORDER BY planned_start DESC, order_id DESC) AS row_no, order_id, machine_id, product_code,
       shift_code, status, planned_start, planned_units, actual_units, good_units, count(*) OVER () AS total_rows
FROM current_orders QUALIFY row_no <= 50
