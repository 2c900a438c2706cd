SELECT
    ticket_id, customer_id, agent_id, subject, category, priority, status, channel,
    try_cast(regexp_extract(COLUMNS('_at$') || 'Z', '^\d{4}-.{5}[T ].{8}[.\d]*(Z|[+-].{5})')
        AS TIMESTAMPTZ) AT TIME ZONE 'UTC',
    if(isnan(first_response_hours), NULL, first_response_hours) AS first_response_hours,
    if(isnan(resolution_hours), NULL, resolution_hours) AS resolution_hours,
    try_cast(round(sla_target_hours) AS BIGINT) AS sla_target_hours,
    sla_breached, is_escalated,
    if(isnan(csat_score), NULL, csat_score) AS csat_score,
    satisfaction_rating
FROM tickets
