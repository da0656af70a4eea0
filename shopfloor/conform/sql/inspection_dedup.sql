SELECT first(inspection_id ORDER BY created_at, inspection_id) AS inspection_id, order_id, inspection_timestamp,
       min(created_at) AS created_at, count(*) AS copies
FROM quality_inspections
GROUP BY order_id, machine_id, inspector_id, inspection_type_code, inspection_timestamp, sample_size, defects_found,
         defect_type_code, defect_description, measurement_value, measurement_unit, pass_fail
