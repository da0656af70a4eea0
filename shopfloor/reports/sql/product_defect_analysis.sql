WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), current_products AS (
    SELECT DISTINCT * FROM products
    WHERE (product_code, updated_at) IN (SELECT product_code, max(updated_at) FROM products GROUP BY 1)
), inspected AS (
    SELECT product_name, product_category AS category, year(inspection_timestamp)::INT AS year,
           month(inspection_timestamp)::INT AS month, pass_fail, defect_type_code,
           count(defect_type_code) OVER (PARTITION BY product_name, category, year, month, defect_type_code) AS frequency
    FROM quality_inspections JOIN current_orders USING (order_id) JOIN current_products USING (product_code)
    WHERE inspection_timestamp::DATE BETWEEN DATE '2020-01-01' AND DATE '2030-01-01'
)
SELECT product_name, category, year, month, count(*) AS total_inspections,
       count(*) FILTER (pass_fail <> 'P') AS total_defects,
       round((100 * total_defects / total_inspections)::DECIMAL(38, 9), 2)::DOUBLE AS defect_rate_pct,
       first(defect_type_code ORDER BY frequency DESC, defect_type_code) AS most_common_defect
FROM inspected GROUP BY 1, 2, 3, 4
