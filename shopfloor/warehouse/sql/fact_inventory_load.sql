SELECT movement_id, strftime(movement_date, '%Y%m%d')::INT AS date_key, md5(s.part_code) AS product_key,
       s.part_code AS product_id, -1 AS supplier_key,
       CASE movement_type WHEN 'GOODS_RECEIPT' THEN 'RECEIPT' WHEN 'GOODS_ISSUE' THEN 'ISSUE'
            WHEN 'STOCK_TRANSFER' THEN 'TRANSFER' WHEN 'RETURN' THEN 'ADJUSTMENT'
            ELSE movement_type END AS movement_type,
       qty::DOUBLE AS quantity
FROM material_movements m LEFT JOIN spare_parts s ON s.part_code = m.part_code
