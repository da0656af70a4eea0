WITH filled AS (
    SELECT DISTINCT * REPLACE (coalesce(reason_code, 'UNKNOWN') AS reason_code) FROM downtime_events
)
SELECT event_id, machine_id, reason_code,
       CASE WHEN reason_code = '' THEN 'Unknown'
            WHEN regexp_matches(upper(reason_code), 'MECH|TOOL|ELEC') THEN 'Equipment Failure'
            WHEN regexp_matches(upper(reason_code), 'PM|SETUP') THEN 'Planned Stop'
            WHEN contains(upper(reason_code), 'MAT') THEN 'Material Shortage'
            ELSE 'Other' END AS downtime_category,
       downtime_start, downtime_minutes::DOUBLE AS downtime_minutes
FROM filled
