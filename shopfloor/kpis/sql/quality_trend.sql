SELECT machine_id, date_trunc('week', inspection_timestamp)::DATE AS week_start, count(*) AS total_inspections,
       sum(sample_size)::BIGINT AS total_sampled, sum(defects_found)::BIGINT AS total_defects,
       total_defects / total_sampled AS defect_rate, 1e6 * defect_rate AS defect_ppm,
       1 - defect_rate AS first_pass_yield, avg((pass_fail = 'P')::INT) AS pass_rate
FROM quality_inspections WHERE sample_size > 0 AND inspection_type_code <> 'FIRST-ARTICLE' GROUP BY 1, 2
