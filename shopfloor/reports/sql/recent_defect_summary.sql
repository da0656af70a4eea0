SELECT machine_id, machine_name, line_code, plant_code, defect_type_code, defect_type_name, defect_category,
       severity_level, is_customer_escape_risk, count(*) AS inspection_count,
       sum(sample_size)::BIGINT AS total_sampled, sum(defects_found)::BIGINT AS total_defects,
       round((100 * total_defects / nullif(total_sampled, 0))::DECIMAL(38, 9), 4)::DOUBLE AS defect_rate_pct,
       round((1000000 * total_defects / nullif(total_sampled, 0))::DECIMAL(38, 9), 2)::DOUBLE AS defect_rate_ppm,
       count(*) FILTER (pass_fail = 'P') AS lots_passed, count(*) FILTER (pass_fail = 'F') AS lots_failed,
       TIMESTAMPTZ '2026-03-25 00:00:00+00' AS window_start, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS window_end
FROM quality_inspections JOIN machines USING (machine_id) LEFT JOIN defect_types USING (defect_type_code)
WHERE inspection_timestamp >= window_start GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
