WITH newest AS (
    SELECT DISTINCT * FROM shipments
    WHERE (shipment_id, updated_at) IN (SELECT shipment_id, max(updated_at) FROM shipments GROUP BY 1)
), categories AS (
    SELECT supplier_code, part_category FROM spare_parts WHERE part_category IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY supplier_code ORDER BY count(*) DESC, part_category) = 1
), members AS (
    SELECT 'customer' AS dimension, customer_id::VARCHAR AS member_id,
           last(trim(customer_name, ' ') ORDER BY updated_at, shipment_id)
               FILTER (trim(customer_name, ' ') <> '') AS member_name,
           last(trim(customer_region, ' ') ORDER BY updated_at, shipment_id)
               FILTER (trim(customer_region, ' ') <> '') AS member_group,
           count(*) AS fact_rows
    FROM newest WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL
    SELECT 'supplier', supplier_code, supplier_code, categories.part_category, count(movement_id)
    FROM spare_parts LEFT JOIN categories USING (supplier_code) LEFT JOIN material_movements USING (part_code)
    WHERE supplier_code <> 'UNKNOWN' GROUP BY supplier_code, categories.part_category
)
SELECT dimension, member_id, row_number() OVER (PARTITION BY dimension ORDER BY member_id) AS member_key,
       member_name, member_group, fact_rows
FROM members
UNION ALL
SELECT 'customer', 'UNKNOWN', -1, 'Unknown Customer', 'Unknown', count(*) FROM newest WHERE customer_id IS NULL
UNION ALL
SELECT 'supplier', 'UNKNOWN', -1, 'Unknown Supplier', 'Unknown', count(*) FROM material_movements
WHERE part_code NOT IN (SELECT part_code FROM spare_parts WHERE supplier_code <> 'UNKNOWN')
