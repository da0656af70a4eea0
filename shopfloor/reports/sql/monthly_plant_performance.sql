WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
)
SELECT year(actual_start)::INT AS year, month(actual_start)::INT AS month, sum(good_units)::BIGINT AS total_good_units,
       sum(scrap_units)::BIGINT AS total_scrap_units,
       round((100 * sum(good_units) / nullif(sum(actual_units), 0))::DECIMAL(38, 9), 2)::DOUBLE AS plant_yield_pct,
       count(DISTINCT m.machine_id) AS active_machines
FROM current_orders o LEFT JOIN machines m ON m.machine_id = o.machine_id
WHERE actual_start::DATE BETWEEN DATE '2020-01-01' AND DATE '2030-01-01' GROUP BY ALL
