-- uses: fct_tickets
SELECT
    priority, sla_target_hours, sla_performance,
    count(*) AS tickets,
    round(avg(first_response_hours) + sign(avg(first_response_hours)) * 1e-9, 2)
        AS avg_response_hours,
    round(avg(resolution_hours) + sign(avg(resolution_hours)) * 1e-9, 2) AS avg_resolution_hours,
    count(*) FILTER (sla_breached) AS breached,
    round(100 * breached / count(*) + 1e-9, 1) AS breach_rate
FROM fct_tickets
GROUP BY priority, sla_target_hours, sla_performance
