WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
)
SELECT order_id, machine_id, product_code, status, actual_start, actual_units, good_units,
       if(actual_units > 0, round_even(good_units / actual_units * 100 * 100, 0) / 100, 0) AS yield_pct, updated_at
FROM current_orders
