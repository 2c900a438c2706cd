-- uses: stg_tickets
WITH newest AS (
    SELECT
        * EXCLUDE (created_at, first_response_at, resolved_at, csat_score, updated_at),
        try_cast(regexp_extract(COLUMNS('(created|response|resolved)_at') || 'Z',
            '^\d{4}-.{5}[T ].{8}[.\d]*(Z|[+-].{5})') AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
        if(isnan(csat_score), NULL, csat_score) AS csat_score,
        make_timestamp(epoch_us(updated_at)) AS updated_at
    FROM ticket_updates u
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id ORDER BY u.updated_at DESC, update_id DESC) = 1
),
timed AS (
    SELECT
        * EXCLUDE (update_id, op),
        CASE priority WHEN 'low' THEN 48 WHEN 'normal' THEN 24 WHEN 'high' THEN 8
            WHEN 'urgent' THEN 2 END::BIGINT AS sla_target_hours,
        (epoch_us(first_response_at) - epoch_us(created_at)) / 3.6e9 AS response,
        (epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9 AS resolution
    FROM newest
    WHERE op <> 'delete'
)
FROM stg_tickets ANTI JOIN ticket_updates USING (ticket_id)
UNION ALL BY NAME
SELECT
    * EXCLUDE (response, resolution),
    round(response + sign(response) * 1e-9, 2) AS first_response_hours,
    round(resolution + sign(resolution) * 1e-9, 2) AS resolution_hours,
    response > sla_target_hours AS sla_breached
FROM timed
