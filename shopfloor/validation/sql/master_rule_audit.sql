WITH audited(table_name, rule_name, failed_rows, total_rows) AS (
    SELECT 'machines', 'machine_type_code', count(*) FILTER (
        machine_type_code NOT IN ('MCH-LATHE', 'MCH-MILL', 'MCH-GRIND', 'MCH-PRESS', 'MCH-CMM', 'MCH-CONV', 'MCH-ASSY')
    ), count(*) FROM machines
    UNION ALL SELECT 'machines', 'rated_capacity_per_hour',
        count(*) FILTER (rated_capacity_per_hour <= 0), count(*) FROM machines
    UNION ALL SELECT 'products', 'standard_cycle_time_sec',
        count(*) FILTER (standard_cycle_time_sec <= 0), count(*) FROM products
    UNION ALL SELECT 'products', 'standard_material_cost',
        count(*) FILTER (standard_material_cost < 0), count(*) FROM products
    UNION ALL SELECT 'products', 'standard_labor_cost',
        count(*) FILTER (standard_labor_cost < 0), count(*) FROM products
    UNION ALL SELECT 'employees', 'role_code', count(*) FILTER (
        role_code NOT IN ('OPR-MCH', 'OPR-SET', 'QA-TECH', 'MNT-TECH', 'MNT-PLNR')
    ), count(*) FROM employees
    UNION ALL SELECT 'employees', 'department_code', count(*) FILTER (
        department_code NOT IN ('DEPT-OPS', 'DEPT-QA', 'DEPT-MNT', 'DEPT-ENG')
    ), count(*) FROM employees
    UNION ALL SELECT 'employees', 'skill_level',
        count(*) FILTER (skill_level NOT IN ('Junior', 'Senior', 'Expert')), count(*) FROM employees
    UNION ALL SELECT 'defect_types', 'defect_category', count(*) FILTER (
        defect_category NOT IN ('Dimensional', 'Surface', 'Structural', 'Functional', 'Other')
    ), count(*) FROM defect_types
    UNION ALL SELECT 'defect_types', 'severity_level',
        count(*) FILTER (severity_level NOT IN ('Critical', 'Major', 'Minor')), count(*) FROM defect_types
    UNION ALL SELECT 'spare_parts', 'part_category', count(*) FILTER (
        part_category NOT IN ('Bearings', 'Seals', 'Filters', 'Belts', 'Electronics', 'Hydraulics', 'Tooling', 'Other')
    ), count(*) FROM spare_parts
    UNION ALL SELECT 'spare_parts', 'stock_qty',
        count(*) FILTER (stock_qty < 0), count(*) FROM spare_parts
    UNION ALL SELECT 'spare_parts', 'reorder_point',
        count(*) FILTER (reorder_point < 0), count(*) FROM spare_parts
    UNION ALL SELECT 'spare_parts', 'lead_time_days',
        count(*) FILTER (lead_time_days < 0), count(*) FROM spare_parts
    UNION ALL SELECT 'spare_parts', 'unit_cost',
        count(*) FILTER (unit_cost < 0), count(*) FROM spare_parts
    UNION ALL SELECT 'pm_schedules', 'interval_days',
        count(*) FILTER (interval_days <= 0), count(*) FROM pm_schedules
    UNION ALL SELECT 'pm_schedules', 'interval_hours',
        count(*) FILTER (interval_hours <= 0), count(*) FROM pm_schedules
    UNION ALL SELECT 'pm_schedules', 'interval_set',
        count(*) FILTER (interval_days IS NULL AND interval_hours IS NULL), count(*) FROM pm_schedules
)
SELECT * FROM audited
