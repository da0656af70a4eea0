WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), current_products AS (
    SELECT DISTINCT * FROM products
    WHERE (product_code, updated_at) IN (SELECT product_code, max(updated_at) FROM products GROUP BY 1)
)
SELECT product_name, count(*) AS total_inspections, count(*) FILTER (defect_type_code = 'REWORK') AS rework_instances,
       round((100 * rework_instances / total_inspections)::DECIMAL(38, 9), 2)::DOUBLE AS rework_pct
FROM quality_inspections JOIN current_orders USING (order_id) JOIN current_products USING (product_code)
GROUP BY product_name
