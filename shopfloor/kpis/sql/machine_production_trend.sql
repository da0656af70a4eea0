WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), current_products AS (
    SELECT DISTINCT * FROM products
    WHERE (product_code, updated_at) IN (SELECT product_code, max(updated_at) FROM products GROUP BY 1)
)
SELECT machine_id, actual_end::DATE AS day_start, count(*) AS total_production_orders,
       coalesce(sum(COLUMNS('^(planned|actual|good|scrap)_units$')), 0)::BIGINT AS "total_\1_units",
       coalesce(sum(good_units), 0) / nullif(sum(actual_units), 0) AS overall_yield,
       coalesce(sum(scrap_units), 0) / nullif(sum(actual_units), 0) AS scrap_rate,
       sum(coalesce(scrap_units, 0) * standard_material_cost)::DOUBLE AS scrap_cost
FROM current_orders LEFT JOIN current_products USING (product_code)
WHERE status = 'Complete' AND actual_end IS NOT NULL GROUP BY 1, 2
