WITH first_written AS (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY machine_id, sensor_type, reading_timestamp ORDER BY reading_id) = 1
), trusted AS (
    SELECT * FROM first_written WHERE value NOT IN (-999, 9999)
), days AS (
    SELECT machine_id, sensor_type, reading_timestamp::DATE AS feature_date, avg(value) AS mean, list(value) AS readings
    FROM trusted GROUP BY ALL
), looking_back AS (
    SELECT machine_id, sensor_type, today.feature_date, today.feature_date - past.feature_date AS age, past.mean,
           past.readings
    FROM days today JOIN days past USING (machine_id, sensor_type) WHERE age BETWEEN 0 AND 29
), features AS (
    SELECT machine_id, sensor_type, feature_date, max(mean) FILTER (age = 0) AS mean_1d,
           list_avg(flatten(list(readings) FILTER (age < 7))) AS mean_7d,
           list_avg(flatten(list(readings) FILTER (age < 14))) AS mean_14d,
           list_avg(flatten(list(readings))) AS mean_30d,
           list_var_samp(flatten(list(readings) FILTER (age < 7))) AS variance_7d,
           max(mean) FILTER (age = 1) AS lag_1d, mean_7d / nullif(mean_30d, 0) AS ratio_7d_30d,
           if(count(*) FILTER (age < 7) > 1, regr_slope(mean, -age) FILTER (age < 7), NULL) AS slope_7d
    FROM looking_back GROUP BY 1, 2, 3
)
SELECT *, (
    SELECT min(feature_date - downtime_end::DATE)::INT FROM maintenance_logs w
    WHERE w.machine_id = features.machine_id AND event_type = 'Planned' AND downtime_end::DATE <= feature_date
) AS days_since_pm, (
    SELECT count(*) FROM maintenance_logs w
    WHERE w.machine_id = features.machine_id AND event_type IN ('Unplanned', 'Emergency')
        AND feature_date - downtime_start::DATE BETWEEN 0 AND 29
) AS failures_30d
FROM features
