WITH current_employees AS (
    SELECT DISTINCT * FROM employees
    WHERE (employee_id, updated_at) IN (SELECT employee_id, max(updated_at) FROM employees GROUP BY 1)
)
SELECT employee_id, first_name, last_name, role_code AS role, shift_assignment AS shift_code,
       count(inspection_id) AS total_inspections, count(*) FILTER (pass_fail = 'P') AS passed_inspections,
       if(total_inspections > 500, 'HIGH/OVERTIME', 'NORMAL') AS utilization_status
FROM current_employees LEFT JOIN quality_inspections ON inspector_id = employee_id GROUP BY 1, 2, 3, 4, 5
