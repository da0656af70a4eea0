WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), current_products AS (
    SELECT DISTINCT * FROM products
    WHERE (product_code, updated_at) IN (SELECT product_code, max(updated_at) FROM products GROUP BY 1)
), measured AS (
    SELECT i.machine_id, product_code, inspection_timestamp, inspection_id, measurement_value * factor AS mm
    FROM quality_inspections i JOIN current_orders USING (order_id)
    JOIN (VALUES ('mm', 1), ('cm', 10), ('um', 0.001), ('in', 25.4)) units(unit, factor)
        ON unit = lower(trim(measurement_unit, ' '))
    WHERE measurement_value IS NOT NULL
), spread AS (
    SELECT product_code, count(*) AS measurements, avg(mm) AS mean_mm, stddev_samp(mm) AS stddev_mm
    FROM measured GROUP BY ALL
)
SELECT spread.*, (spec_upper - spec_lower) / (6 * nullif(stddev_mm, 0)) AS cp,
       if(cp IS NULL, NULL, least(spec_upper - mean_mm, mean_mm - spec_lower) / (3 * stddev_mm)) AS cpk,
       mean_mm - measurement_nominal AS mean_deviation, cpk >= 1.33 AS is_capable
FROM spread JOIN current_products USING (product_code)
