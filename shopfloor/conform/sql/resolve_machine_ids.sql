WITH delivered(table_name, source_id, row_count) AS (
    SELECT 'sensor_readings', machine_id, count(*) FROM sensor_readings GROUP BY machine_id
    UNION ALL SELECT 'downtime_events', machine_id, count(*) FROM downtime_events GROUP BY machine_id
    UNION ALL SELECT 'maintenance_logs', machine_id, count(*) FROM maintenance_logs GROUP BY machine_id
    UNION ALL SELECT 'production_orders', machine_id, count(*) FROM production_orders GROUP BY machine_id
), looked_up AS (
    SELECT *, source_id IN (SELECT machine_id FROM machines) AS is_id, ARRAY(
        SELECT machine_id FROM machines WHERE source_id = CASE table_name
            WHEN 'maintenance_logs' THEN asset_tag_number
            WHEN 'production_orders' THEN erp_work_center_code
            ELSE scada_tag_name END
    ) AS owners
    FROM delivered
)
SELECT table_name, source_id, CASE WHEN is_id THEN source_id WHEN len(owners) = 1 THEN owners[1] END AS machine_id,
       CASE WHEN is_id THEN 'id' WHEN len(owners) = 1 THEN 'alias' WHEN len(owners) > 1 THEN 'ambiguous'
            ELSE 'none' END AS matched_by,
       row_count
FROM looked_up
