WITH stock AS (
    SELECT part_code, max(movement_date) AS last_moved,
           sum(qty * ((movement_type IN ('GOODS_RECEIPT', 'RETURN'))::INT - (movement_type = 'GOODS_ISSUE')::INT)) AS level
    FROM material_movements WHERE movement_date BETWEEN DATE '2020-01-01' AND DATE '2030-01-01' GROUP BY ALL
)
SELECT part_code AS product_id, year(movement_date)::INT AS year, month(movement_date)::INT AS month,
       sum(qty)::DOUBLE AS total_issued, max(level)::DOUBLE AS current_stock_level,
       if(total_issued > 0, round((30 * current_stock_level / total_issued)::DECIMAL(38, 9), 1)::DOUBLE, 999)
           AS estimated_days_of_inventory
FROM material_movements JOIN stock USING (part_code) SEMI JOIN spare_parts USING (part_code)
WHERE movement_type = 'GOODS_ISSUE' AND movement_date BETWEEN DATE '2020-01-01' AND DATE '2030-01-01' GROUP BY 1, 2, 3
