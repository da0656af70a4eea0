WITH spares AS (
    SELECT work_order_id,
           sum(total_cost * CASE movement_type WHEN 'GOODS_ISSUE' THEN 1 WHEN 'RETURN' THEN -1 END) AS parts_cost
    FROM material_movements GROUP BY 1
), work AS (
    SELECT *, event_type IN ('Unplanned', 'Emergency') AS is_failure,
           coalesce(failure_code, if(is_failure, 'FC-OTHER', 'UNKNOWN')) AS code
    FROM maintenance_logs LEFT JOIN spares USING (work_order_id)
), numbered AS (
    SELECT code, row_number() OVER (ORDER BY code) AS number FROM work WHERE code <> 'UNKNOWN' GROUP BY code
)
SELECT code AS failure_code, coalesce(machine_type_code, 'UNKNOWN') AS machine_type_code,
       date_trunc('month', downtime_start)::DATE AS month_start, coalesce(number, -1)::INT AS failure_code_sk,
       count(*) AS work_orders, count(DISTINCT machine_id) AS machines_affected,
       coalesce(sum(downtime_minutes), 0)::DOUBLE AS downtime_minutes,
       coalesce(sum(repair_cost), 0)::DOUBLE AS repair_cost, coalesce(sum(parts_cost), 0)::DOUBLE AS parts_cost,
       avg((epoch_us(downtime_end) - epoch_us(downtime_start)) / 3.6e9)
           FILTER (is_failure AND downtime_end >= downtime_start) AS mttr_hours
FROM work LEFT JOIN numbered USING (code) LEFT JOIN machines USING (machine_id) GROUP BY 1, 2, 3, 4
