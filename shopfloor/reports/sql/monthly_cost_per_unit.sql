WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), current_products AS (
    SELECT DISTINCT * FROM products
    WHERE (product_code, updated_at) IN (SELECT product_code, max(updated_at) FROM products GROUP BY 1)
), months AS (
    SELECT year(actual_start)::INT AS year, month(actual_start)::INT AS month,
           sum(actual_units * unit_price * 0.6)::DOUBLE AS total_production_cost,
           (sum(actual_units) FILTER (machine_name IS NOT NULL))::BIGINT AS total_units_produced
    FROM current_orders LEFT JOIN current_products USING (product_code) LEFT JOIN machines USING (machine_id)
    WHERE actual_start::DATE BETWEEN DATE '2020-01-01' AND DATE '2030-01-01' GROUP BY ALL HAVING count(product_name) > 0
)
SELECT *, round((total_production_cost / nullif(total_units_produced, 0))::DECIMAL(38, 9), 2)::DOUBLE AS cost_per_unit
FROM months
