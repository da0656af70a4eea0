SELECT machine_id,
       (row_number() OVER (ORDER BY created_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00', machine_id))::INT AS machine_key,
       machine_name, machine_type_code, line_code, is_active
FROM machines
