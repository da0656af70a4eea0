WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), measured AS (
    SELECT i.machine_id, product_code, inspection_timestamp, inspection_id, measurement_value * factor AS mm
    FROM quality_inspections i JOIN current_orders USING (order_id)
    JOIN (VALUES ('mm', 1), ('cm', 10), ('um', 0.001), ('in', 25.4)) units(unit, factor)
        ON unit = lower(trim(measurement_unit, ' '))
    WHERE measurement_value IS NOT NULL
), numbered AS (
    SELECT *, (row_number() OVER (
        PARTITION BY machine_id, product_code ORDER BY inspection_timestamp, inspection_id
    ) + 4) // 5 AS subgroup_no
    FROM measured
), subgroups AS (
    SELECT machine_id, product_code, subgroup_no::INT AS subgroup_no, avg(mm) AS x_bar,
           (max(mm) - min(mm))::DOUBLE AS value_range
    FROM numbered GROUP BY ALL HAVING count(*) = 5
)
SELECT *, avg(x_bar) OVER series AS center_line, avg(value_range) OVER series AS mean_range,
       center_line - 0.577 * mean_range AS x_lcl, center_line + 0.577 * mean_range AS x_ucl, 2.114 * mean_range AS r_ucl,
       greatest(x_lcl - x_bar, x_bar - x_ucl, value_range - r_ucl) > 1e-12 AS out_of_control
FROM subgroups WINDOW series AS (PARTITION BY machine_id, product_code)
