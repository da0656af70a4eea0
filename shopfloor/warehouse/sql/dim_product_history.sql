WITH seen AS (
    SELECT DISTINCT products.*
    FROM products JOIN unnest([
        TIMESTAMPTZ '2026-01-01 00:00:00+00', TIMESTAMPTZ '2026-02-01 00:00:00+00',
        TIMESTAMPTZ '2026-03-01 00:00:00+00', TIMESTAMPTZ 'infinity'
    ]) snapshots(taken) ON updated_at < taken
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY product_code, taken)
)
SELECT md5(product_code || '@' || epoch_us(updated_at)) AS product_key, product_code AS product_id, product_name,
       product_category AS category, unit_price::DOUBLE AS unit_price, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY product_code ORDER BY updated_at) AS valid_to, valid_to IS NULL AS is_current
FROM seen
