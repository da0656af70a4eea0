WITH history AS (
    SELECT *, (
        SELECT max(e.downtime_start) FROM maintenance_logs e
        WHERE e.machine_id = w.machine_id AND e.event_type IN ('Unplanned', 'Emergency') AND e.downtime_start < w.downtime_start
    ) AS last_failure, (
        SELECT max(e.downtime_end) FROM maintenance_logs e
        WHERE e.machine_id = w.machine_id AND e.event_type = 'Planned'
            AND e.downtime_start < w.downtime_start AND e.downtime_end < w.downtime_start
    ) AS last_pm, (
        SELECT max(e.downtime_end::DATE + coalesce(interval_days, 30))
        FROM maintenance_logs e JOIN pm_schedules USING (pm_schedule_id)
        WHERE e.pm_schedule_id = w.pm_schedule_id AND e.event_type = 'Planned'
            AND e.downtime_start < w.downtime_start AND e.downtime_end < w.downtime_start
    ) AS due, event_type IN ('Unplanned', 'Emergency') AS failed
    FROM maintenance_logs w
)
SELECT work_order_id, machine_id,
       if(failed, (epoch_us(downtime_end) - epoch_us(downtime_start)) / 1e6 / 60, NULL) AS mttr_minutes,
       if(failed, (epoch_us(downtime_start) - epoch_us(last_failure)) / 1e6 / 86400, NULL) AS days_since_last_failure,
       (epoch_us(downtime_start) - epoch_us(last_pm)) / 1e6 / 86400 AS days_since_last_pm,
       if(event_type = 'Planned', abs(downtime_start::DATE - due) <= 3, NULL) AS pm_compliance
FROM history
