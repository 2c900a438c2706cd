-- uses: stg_tickets
SELECT
    created_at::DATE AS ticket_date,
    priority,
    count(*) AS tickets,
    count(*) FILTER (sla_breached) AS breached,
    count(*) FILTER (is_escalated) AS escalated,
    round(100 * breached / count(*) + 1e-9, 1) AS breach_rate,
    round(avg(first_response_hours) + sign(avg(first_response_hours)) * 1e-9, 2)
        AS avg_response_hours
FROM stg_tickets
WHERE created_at IS NOT NULL
GROUP BY ticket_date, priority
