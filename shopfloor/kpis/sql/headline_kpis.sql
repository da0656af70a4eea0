WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), current_products AS (
    SELECT DISTINCT * FROM products
    WHERE (product_code, updated_at) IN (SELECT product_code, max(updated_at) FROM products GROUP BY 1)
), stops AS (
    SELECT DISTINCT * FROM downtime_events
), runs AS (
    SELECT o.*, p.standard_cycle_time_sec AS cycle_sec,
           coalesce(epoch_us(planned_end) - epoch_us(planned_start), 27000000000) * 0.000001 AS planned_sec,
           60 * coalesce(minutes, 0) AS stopped_sec, planned_sec - stopped_sec AS run_sec
    FROM current_orders o LEFT JOIN current_products p USING (product_code)
    LEFT JOIN (SELECT order_id, sum(downtime_minutes) AS minutes FROM stops GROUP BY ALL) USING (order_id)
    WHERE status = 'Complete'
)
SELECT count(*) AS order_count, coalesce(sum(good_units), 0)::BIGINT AS total_good_units,
       sum(good_units) / nullif(sum(actual_units), 0) AS overall_yield,
       sum(good_units * cycle_sec) / nullif(sum(planned_sec), 0) AS oee,
       1 - sum(stopped_sec) / nullif(sum(planned_sec), 0) AS availability,
       (SELECT sum(defects_found) / sum(sample_size) FROM quality_inspections
        WHERE sample_size > 0 AND inspection_type_code <> 'FIRST-ARTICLE') AS defect_rate,
       (SELECT count(*) FROM maintenance_logs WHERE event_type IN ('Unplanned', 'Emergency')) AS failures,
       (SELECT avg((epoch_us(downtime_end) - epoch_us(downtime_start)) / 1e6) / 3600 FROM maintenance_logs
        WHERE event_type IN ('Unplanned', 'Emergency') AND downtime_end >= downtime_start) AS mttr_hours,
       (SELECT avg((event_type = 'Planned')::INT) FROM maintenance_logs) AS planned_ratio
FROM runs WHERE COLUMNS(['cycle_sec', 'actual_units', 'good_units']) IS NOT NULL
