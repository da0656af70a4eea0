WITH current_employees AS (
    SELECT DISTINCT * FROM employees
    WHERE (employee_id, updated_at) IN (SELECT employee_id, max(updated_at) FROM employees GROUP BY 1)
)
SELECT employee_id, first_name, last_name, shift_assignment AS shift_code, year(inspection_timestamp)::INT AS year,
       month(inspection_timestamp)::INT AS month, count(*) AS inspections_performed,
       count(*) FILTER (pass_fail = 'P') AS passed_inspections,
       round((100 * passed_inspections / inspections_performed)::DECIMAL(38, 9), 2)::DOUBLE AS quality_yield_by_operator
FROM quality_inspections JOIN current_employees ON employee_id = inspector_id
WHERE inspection_timestamp::DATE BETWEEN DATE '2020-01-01' AND DATE '2030-01-01' GROUP BY 1, 2, 3, 4, 5, 6
