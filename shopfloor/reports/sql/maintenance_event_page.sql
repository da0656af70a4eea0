SELECT row_number() OVER (ORDER BY downtime_start DESC, work_order_id DESC) AS row_no, work_order_id, machine_id,
       event_type, failure_code, downtime_start, downtime_end, downtime_minutes::DOUBLE AS downtime_minutes,
       count(*) OVER () AS total_rows
FROM maintenance_logs QUALIFY row_no <= 50
