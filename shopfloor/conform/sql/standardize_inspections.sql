WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), current_products AS (
    SELECT DISTINCT * FROM products
    WHERE (product_code, updated_at) IN (SELECT product_code, max(updated_at) FROM products GROUP BY 1)
), defect_keys AS (
    SELECT defect_type_code AS code, (row_number() OVER (ORDER BY defect_type_code))::INT AS key FROM defect_types
), standard AS (
    SELECT *, coalesce(defect_type_code, if(defects_found > 0, 'DFT-OTHER', NULL)) AS code,
           round(measurement_value * CASE lower(trim(measurement_unit, ' '))
               WHEN 'mm' THEN 1 WHEN 'cm' THEN 10 WHEN 'um' THEN 0.001 WHEN 'in' THEN 25.4 END, 6) AS mm
    FROM quality_inspections
)
SELECT inspection_id, mm::DOUBLE AS measurement_mm, (mm - measurement_nominal)::DOUBLE AS measurement_deviation,
       code AS defect_type_code, coalesce(key, -1) AS defect_type_sk,
       1e6 * defects_found / nullif(sample_size, 0) AS defect_rate_ppm
FROM standard LEFT JOIN defect_keys USING (code) LEFT JOIN current_orders USING (order_id)
LEFT JOIN current_products USING (product_code)
