SELECT
    agent_id, first_name, last_name, email, team,
    level AS agent_level,
    try_cast(regexp_extract(hire_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS hire_date,
    is_active,
    try_cast(regexp_extract(created_at || 'Z', '^\d{4}-.{5}[T ].{8}[.\d]*(Z|[+-].{5})')
        AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at
FROM agents
