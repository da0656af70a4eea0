WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), machine_keys AS (
    SELECT machine_id, (row_number() OVER (ORDER BY machine_id))::INT AS machine_key FROM machines
), loaded AS (
    SELECT o.*, (
        SELECT max(p.updated_at) FROM products p
        WHERE p.product_code = o.product_code AND p.updated_at < CASE
            WHEN o.updated_at < TIMESTAMPTZ '2026-02-01 00:00:00+00' THEN TIMESTAMPTZ '2026-02-01 00:00:00+00'
            WHEN o.updated_at < TIMESTAMPTZ '2026-03-01 00:00:00+00' THEN TIMESTAMPTZ '2026-03-01 00:00:00+00'
            ELSE TIMESTAMPTZ 'infinity' END
    ) AS product_valid_from
    FROM current_orders o
)
SELECT order_id, strftime(actual_start, '%Y%m%d')::INT AS date_key, machine_key,
       md5(product_code || '@' || epoch_us(product_valid_from)) AS product_key, product_valid_from,
       planned_units, actual_units, good_units, scrap_units,
       if(actual_units > 0, round_even(good_units / actual_units * 100 * 100, 0) / 100, 0) AS yield_pct, updated_at
FROM loaded LEFT JOIN machine_keys USING (machine_id)
