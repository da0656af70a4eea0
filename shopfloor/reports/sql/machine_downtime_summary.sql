WITH stops AS (
    SELECT DISTINCT * FROM downtime_events
)
SELECT machine_id, machine_name, machine_type_code, line_code, plant_code, count(*) AS total_events,
       count(*) FILTER (NOT is_planned) AS unplanned_events, total_events - unplanned_events AS planned_events,
       sum(coalesce(downtime_minutes, 0))::DOUBLE AS total_downtime_min,
       sum(coalesce(downtime_minutes, 0) * (NOT is_planned)::INT)::DOUBLE AS unplanned_downtime_min,
       sum(coalesce(downtime_minutes, 0) * is_planned::INT)::DOUBLE AS planned_downtime_min,
       round((unplanned_downtime_min / nullif(unplanned_events, 0))::DECIMAL(38, 9), 2)::DOUBLE AS avg_mttr_minutes,
       TIMESTAMPTZ '2026-03-02 00:00:00+00' AS window_start, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS window_end
FROM stops JOIN machines USING (machine_id) WHERE downtime_start >= window_start GROUP BY 1, 2, 3, 4, 5
