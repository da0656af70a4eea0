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
), scoped AS (
    SELECT *, unnest(['machine', 'month', 'all']) AS scope,
           unnest([machine_id, strftime(actual_end, '%Y-%m'), 'all']) AS member
    FROM runs WHERE COLUMNS(['cycle_sec', 'actual_end', 'actual_units', 'good_units']) IS NOT NULL
)
SELECT scope, member, count(*) AS order_count, sum(run_sec) / nullif(sum(planned_sec), 0) AS availability,
       sum(actual_units * cycle_sec) / nullif(sum(run_sec), 0) AS performance,
       sum(good_units) / nullif(sum(actual_units), 0) AS quality, availability * performance * quality AS oee,
       oee - 0.85 AS gap_to_benchmark,
       CASE WHEN round(oee, 12) >= 0.85 THEN 'World-Class' WHEN round(oee, 12) >= 0.75 THEN 'Good'
            WHEN round(oee, 12) >= 0.6 THEN 'Acceptable' WHEN oee IS NOT NULL THEN 'Poor' END AS band
FROM scoped GROUP BY scope, member
