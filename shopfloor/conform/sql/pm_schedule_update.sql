WITH done AS (
    SELECT pm_schedule_id, max(downtime_end::DATE) AS day FROM maintenance_logs WHERE event_type = 'Planned' GROUP BY ALL
), judged AS (
    SELECT *, is_active AND day IS NOT NULL AND coalesce(last_performed_date < day, true) AS was_updated
    FROM pm_schedules LEFT JOIN done USING (pm_schedule_id)
)
SELECT pm_schedule_id, machine_id, if(was_updated, day, last_performed_date) AS last_performed_date,
       if(was_updated, day + coalesce(interval_days, 30), next_due_date) AS next_due_date,
       if(was_updated, TIMESTAMPTZ '2026-04-01 00:00:00+00', updated_at) AS updated_at, was_updated
FROM judged
