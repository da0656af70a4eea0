WITH seen AS (
    SELECT DISTINCT employees.*
    FROM employees JOIN unnest([
        TIMESTAMPTZ '2026-02-01 00:00:00+00', TIMESTAMPTZ '2026-03-01 00:00:00+00', TIMESTAMPTZ 'infinity'
    ]) snapshots(taken) ON updated_at < taken
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY employee_id, taken)
)
SELECT md5(employee_id || '@' || epoch_us(updated_at)) AS employee_key, employee_id, first_name, last_name,
       role_code AS role, shift_assignment AS shift_code, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY employee_id ORDER BY updated_at) AS valid_to, valid_to IS NULL AS is_current
FROM seen
