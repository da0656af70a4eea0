WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), current_products AS (
    SELECT DISTINCT * FROM products
    WHERE (product_code, updated_at) IN (SELECT product_code, max(updated_at) FROM products GROUP BY 1)
)
SELECT order_id, o.product_code, earlier.updated_at AS product_valid_from,
       (good_units * earlier.unit_price)::DOUBLE AS revenue_then, (good_units * newest.unit_price)::DOUBLE AS revenue_now
FROM current_orders o
ASOF LEFT JOIN products earlier ON earlier.product_code = o.product_code AND earlier.updated_at <= actual_start
LEFT JOIN current_products newest ON newest.product_code = o.product_code
WHERE actual_start IS NOT NULL
