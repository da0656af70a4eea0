WITH stock AS (
    SELECT part_code, max(movement_date) AS last_moved,
           sum(qty * ((movement_type IN ('GOODS_RECEIPT', 'RETURN'))::INT - (movement_type = 'GOODS_ISSUE')::INT)) AS level
    FROM material_movements WHERE movement_date BETWEEN DATE '2020-01-01' AND DATE '2030-01-01' GROUP BY ALL
)
SELECT part_code AS product_id, part_description AS product_name, part_category AS category,
       level::DOUBLE AS current_stock_level, last_moved AS last_movement_date
FROM stock JOIN spare_parts USING (part_code)
