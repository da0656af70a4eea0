WITH stops AS (
    SELECT DISTINCT * FROM downtime_events
), totals(chart, category, amount) AS (
    SELECT 'defects', coalesce(defect_type_code, 'DFT-OTHER'), sum(defects_found)::DOUBLE
        FROM quality_inspections GROUP BY 2
    UNION ALL SELECT 'stop_reasons', coalesce(reason_code, 'UNKNOWN'), sum(downtime_minutes) FROM stops GROUP BY 2
    UNION ALL SELECT 'stop_machines', machine_id, sum(downtime_minutes) FROM stops GROUP BY 2
    UNION ALL SELECT 'failure_modes', coalesce(failure_code, 'FC-OTHER'), count(*)
        FROM maintenance_logs WHERE event_type IN ('Unplanned', 'Emergency') GROUP BY 2
)
SELECT *, (row_number() OVER ranking)::INT AS rank_no, amount / sum(amount) OVER whole AS share,
       sum(amount) OVER ranking / sum(amount) OVER whole AS cumulative_share
FROM totals WHERE amount > 0
WINDOW whole AS (PARTITION BY chart), ranking AS (PARTITION BY chart ORDER BY amount DESC, category)
