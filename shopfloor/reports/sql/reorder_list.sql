SELECT part_code, part_description, supplier_code, stock_qty::DOUBLE AS stock_qty,
       reorder_point::DOUBLE AS reorder_point, (reorder_point - stock_qty)::DOUBLE AS shortfall,
       DATE '2026-04-01' + lead_time_days AS expected_date
FROM spare_parts WHERE stock_qty <= reorder_point
