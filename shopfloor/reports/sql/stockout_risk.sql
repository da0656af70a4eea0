WITH stock AS (
    SELECT part_code, max(movement_date) AS last_moved,
           sum(qty * ((movement_type IN ('GOODS_RECEIPT', 'RETURN'))::INT - (movement_type = 'GOODS_ISSUE')::INT)) AS level
    FROM material_movements WHERE movement_date BETWEEN DATE '2020-01-01' AND DATE '2030-01-01' GROUP BY ALL
)
SELECT part_code AS product_id, part_description AS product_name, max(level)::DOUBLE AS current_stock_level,
       sum(qty) / count(DISTINCT movement_date) AS avg_daily_usage,
       if(avg_daily_usage > 0, round((current_stock_level / avg_daily_usage)::DECIMAL(38, 9), 1)::DOUBLE, 999)
           AS estimated_days_until_stockout
FROM material_movements JOIN stock USING (part_code) JOIN spare_parts USING (part_code)
WHERE movement_type = 'GOODS_ISSUE' AND movement_date >= DATE '2026-03-02' GROUP BY 1, 2
