WITH stops AS (
    SELECT DISTINCT * FROM downtime_events
), days AS (
    SELECT plant_code, DATE '2025-12-01' + unnest(range(121))::INT AS shift_date FROM machines GROUP BY plant_code
), shifts AS (
    SELECT *, unnest(['SHIFT-A', 'SHIFT-B', 'SHIFT-C']) AS shift_code,
           shift_date::TIMESTAMPTZ + to_hours(unnest([6, 14, 22])) AS begins
    FROM days WHERE isodow(shift_date) <> 7
), windows AS (
    SELECT * EXCLUDE (begins), begins + INTERVAL 15 MINUTE AS window_start, begins + INTERVAL 475 MINUTE AS window_end
    FROM shifts
)
SELECT windows.*, count(event_id) AS stop_count, coalesce(sum(s.downtime_minutes), 0)::DOUBLE AS downtime_minutes
FROM windows LEFT JOIN (FROM stops JOIN machines USING (machine_id)) s
    ON s.plant_code = windows.plant_code AND downtime_start >= window_start AND downtime_start < window_end
GROUP BY ALL
