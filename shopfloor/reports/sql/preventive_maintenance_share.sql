SELECT machine_id, machine_name, count(*) FILTER (event_type = 'Planned') AS pm_count,
       count(*) FILTER (event_type IN ('Unplanned', 'Emergency')) AS breakdown_count,
       round((100 * pm_count / count(*))::DECIMAL(38, 9), 2)::DOUBLE AS pm_compliance_pct
FROM maintenance_logs JOIN machines USING (machine_id) GROUP BY machine_id, machine_name
