-- uses: stg_tickets
WITH timed AS (
    SELECT
        ticket_id,
        CASE priority WHEN 'low' THEN 48 WHEN 'normal' THEN 24 WHEN 'high' THEN 8
            WHEN 'urgent' THEN 2 END::BIGINT AS target,
        (epoch_us(first_response_at) - epoch_us(created_at)) / 3.6e9 AS response,
        (epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9 AS resolution
    FROM stg_tickets
)
SELECT
    ticket_id,
    target AS sla_target_hours,
    round(response + sign(response) * 1e-9, 2) AS first_response_hours,
    round(resolution + sign(resolution) * 1e-9, 2) AS resolution_hours,
    response > target AS sla_breached
FROM timed
