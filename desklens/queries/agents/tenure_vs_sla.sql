-- uses: stg_tickets stg_agents
SELECT
    agent_level,
    floor((t.created_at::DATE - hire_date) / 365)::INTEGER AS tenure_years,
    count(DISTINCT agent_id) AS agent_count,
    count(*) AS tickets,
    round(100 * count(*) FILTER (sla_breached) / count(*) + 1e-9, 1) AS breach_rate,
    round(avg(first_response_hours) + sign(avg(first_response_hours)) * 1e-9, 2)
        AS avg_response_hours,
    round(avg(csat_score) + 1e-9, 2) AS avg_csat
FROM stg_tickets t JOIN stg_agents USING (agent_id)
WHERE t.created_at IS NOT NULL AND hire_date IS NOT NULL
GROUP BY ALL
