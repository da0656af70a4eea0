WITH costed_work AS (
    SELECT w.*, coalesce((
        SELECT sum(CASE m.movement_type WHEN 'GOODS_ISSUE' THEN m.total_cost WHEN 'RETURN' THEN -m.total_cost END)
        FROM material_movements m WHERE m.work_order_id = w.work_order_id
    ), 0) AS parts_cost
    FROM maintenance_logs w
)
SELECT machine_id, machine_name, year(downtime_start)::INT AS year, month(downtime_start)::INT AS month,
       count(*) AS breakdown_frequency, sum(downtime_minutes)::DOUBLE AS total_downtime,
       sum(parts_cost)::DOUBLE AS total_maintenance_cost,
       round((sum(downtime_minutes) / count(*) / 60)::DECIMAL(38, 9), 2)::DOUBLE AS avg_mttr_hours
FROM costed_work JOIN machines USING (machine_id)
WHERE downtime_start::DATE BETWEEN DATE '2020-01-01' AND DATE '2030-01-01' GROUP BY ALL
