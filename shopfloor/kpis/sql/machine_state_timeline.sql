WITH orders AS (
    SELECT DISTINCT * FROM production_orders
    WHERE (order_id, updated_at) IN (SELECT order_id, max(updated_at) FROM production_orders GROUP BY 1)
), covers AS (
    SELECT machine_id, actual_start AS opens, actual_end AS closes, 3 AS precedence FROM orders WHERE closes > opens
    UNION ALL
    SELECT machine_id, downtime_start, downtime_end, if(is_planned, 2, 1) FROM downtime_events
    WHERE downtime_end > downtime_start
), instants AS (
    SELECT DISTINCT machine_id, unnest([opens, closes]) AS instant FROM covers
), judged AS (
    SELECT instants.machine_id, instant, coalesce(min(precedence), 4) AS precedence
    FROM instants LEFT JOIN covers ON covers.machine_id = instants.machine_id AND opens <= instant AND instant < closes
    GROUP BY 1, 2
), changes AS (
    SELECT * FROM judged
    QUALIFY precedence IS DISTINCT FROM lag(precedence) OVER (PARTITION BY machine_id ORDER BY instant)
)
SELECT machine_id, instant AS state_start, lead(instant) OVER (PARTITION BY machine_id ORDER BY instant) AS state_end,
       ['unplanned_down', 'planned_down', 'running', 'idle'][precedence] AS state,
       (epoch_us(state_end) - epoch_us(state_start)) / 6e7 AS duration_minutes
FROM changes QUALIFY state_end IS NOT NULL
