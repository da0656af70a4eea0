SELECT date_trunc('month', reading_timestamp)::DATE AS month_start,
       count(*) FILTER (reading_timestamp >= TIMESTAMPTZ '2026-01-01 00:00:00+00') AS live_rows,
       count(*) - live_rows AS archived_rows
FROM sensor_readings GROUP BY 1
