SELECT product_code, product_name, unit_price::DOUBLE AS unit_price, updated_at,
       if(updated_at < TIMESTAMPTZ '2026-02-01 00:00:00+00', 1, 2) AS load_no
FROM products QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY load_no, updated_at DESC) = 1
