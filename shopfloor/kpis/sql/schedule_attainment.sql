WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), scheduled AS (
    SELECT *, coalesce(planned_end, planned_start + INTERVAL 450 MINUTE) AS due
    FROM current_orders WHERE status <> 'Cancelled' AND due < TIMESTAMPTZ '2026-04-01 00:00:00+00'
)
SELECT line_code, date_trunc('month', due)::DATE AS month_start, count(*) AS scheduled_orders,
       count(*) FILTER (status = 'Complete' AND actual_end <= due) AS on_time_orders,
       on_time_orders / scheduled_orders AS attainment
FROM scheduled JOIN machines USING (machine_id) GROUP BY 1, 2
