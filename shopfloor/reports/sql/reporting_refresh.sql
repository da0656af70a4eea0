WITH current_orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), current_products AS (
    SELECT DISTINCT * FROM products
    WHERE (product_code, updated_at) IN (SELECT product_code, max(updated_at) FROM products GROUP BY 1)
), dated_orders AS (
    SELECT *, date_trunc('month', actual_start) AS month FROM current_orders
    WHERE actual_start::DATE BETWEEN DATE '2020-01-01' AND DATE '2030-01-01'
), dated_inspections AS (
    SELECT *, date_trunc('month', inspection_timestamp) AS month FROM quality_inspections
    WHERE inspection_timestamp::DATE BETWEEN DATE '2020-01-01' AND DATE '2030-01-01'
), dated_movements AS (
    SELECT *, date_trunc('month', movement_date) AS month FROM material_movements SEMI JOIN spare_parts USING (part_code)
    WHERE movement_date BETWEEN DATE '2020-01-01' AND DATE '2030-01-01'
), reports(report_name, row_count) AS (
    SELECT unnest(['mvw_daily_machine_performance', 'vw_prod_daily_machine_stats']),
        count(DISTINCT (machine_id, actual_start::DATE)) FROM current_orders SEMI JOIN machines USING (machine_id)
    UNION ALL SELECT unnest(['mvw_monthly_financial_summary', 'vw_fin_profitability_trend']), count(DISTINCT month)
        FROM dated_orders SEMI JOIN products USING (product_code)
    UNION ALL SELECT 'vw_exec_plant_performance', count(DISTINCT month) FROM dated_orders
    UNION ALL SELECT 'vw_current_inventory_status', count(DISTINCT part_code) FROM dated_movements
    UNION ALL SELECT 'vw_inv_turnover_analysis', count(DISTINCT (part_code, month))
        FROM dated_movements WHERE movement_type = 'GOODS_ISSUE'
    UNION ALL SELECT 'vw_maint_reliability_trends', count(DISTINCT (machine_id, date_trunc('month', downtime_start)))
        FROM maintenance_logs SEMI JOIN machines USING (machine_id)
        WHERE downtime_start::DATE BETWEEN DATE '2020-01-01' AND DATE '2030-01-01'
    UNION ALL SELECT 'vw_qual_defect_analysis', count(DISTINCT (product_name, product_category, month))
        FROM dated_inspections JOIN current_orders USING (order_id) JOIN current_products USING (product_code)
    UNION ALL SELECT 'vw_workforce_performance', count(DISTINCT (inspector_id, month))
        FROM dated_inspections SEMI JOIN employees ON employee_id = inspector_id
    UNION ALL SELECT 'vw_active_workforce', count(DISTINCT employee_id) FROM employees
    UNION ALL SELECT unnest(['kpi_oee_ytd', 'kpi_fpy_ytd', 'kpi_reliability_ytd']), 1
)
SELECT report_name, starts_with(report_name, 'mvw_') AS is_stored, row_count FROM reports
