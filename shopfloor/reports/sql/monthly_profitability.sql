WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), current_products AS (
    SELECT DISTINCT * FROM products
    WHERE (product_code, updated_at) IN (SELECT product_code, max(updated_at) FROM products GROUP BY 1)
), costed_work AS (
    SELECT w.*, coalesce((
        SELECT sum(CASE m.movement_type WHEN 'GOODS_ISSUE' THEN m.total_cost WHEN 'RETURN' THEN -m.total_cost END)
        FROM material_movements m WHERE m.work_order_id = w.work_order_id
    ), 0) AS parts_cost
    FROM maintenance_logs w
), sales AS (
    SELECT actual_start::DATE AS day, sum(good_units * unit_price) AS earned,
           sum(actual_units * unit_price * 0.6) AS spent
    FROM current_orders JOIN current_products USING (product_code) WHERE day BETWEEN DATE '2020-01-01' AND DATE '2030-01-01' GROUP BY ALL
), sales_and_spares AS (
    SELECT *, coalesce((SELECT sum(parts_cost) FROM costed_work WHERE downtime_start::DATE = day), 0) AS spares
    FROM sales
), months AS (
    SELECT year(day)::INT AS year, month(day)::INT AS month, sum(earned) AS earned, sum(spent) AS spent,
           sum(spares) AS spares, sum(earned - spent - spares) AS margin
    FROM sales_and_spares GROUP BY ALL
)
SELECT year, month, earned::DOUBLE AS total_revenue, spent::DOUBLE AS total_production_cost,
       spares::DOUBLE AS total_maintenance_cost, margin::DOUBLE AS gross_margin,
       round((100 * margin / nullif(earned, 0))::DECIMAL(38, 9), 2)::DOUBLE AS gross_margin_pct,
       (SELECT sum(margin) FROM months m WHERE m.year = months.year AND m.month <= months.month)::DOUBLE
           AS ytd_gross_margin
FROM months
