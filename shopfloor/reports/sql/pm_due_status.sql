SELECT pm_schedule_id, machine_id, machine_name, machine_type_code, line_code, plant_code, pm_type, interval_days,
       interval_hours::DOUBLE AS interval_hours, last_performed_date, next_due_date,
       (DATE '2026-04-01' - next_due_date)::INT AS days_overdue,
       CASE WHEN days_overdue IS NULL THEN 'Unknown' WHEN days_overdue > 3 THEN 'Overdue'
            WHEN days_overdue >= -3 THEN 'Due Soon' ELSE 'Compliant' END AS compliance_status
FROM pm_schedules JOIN machines USING (machine_id) WHERE pm_schedules.is_active
