-- The weekly KPIs computed afresh from the merged tickets.
-- uses: tickets_upsert current_agents
SELECT
    md5(coalesce(agent_id, '_null_') || '-' || coalesce(ticket_week, '_null_')) AS performance_key,
    agent_id, agent_first_name, agent_last_name, agent_level, assigned_team, ticket_week,
    count(*) AS tickets_resolved,
    avg(first_response_hours) AS avg_first_response_hours,
    avg(resolution_hours) AS avg_resolution_hours,
    avg(csat_score) AS avg_csat_score,
    count(*) FILTER (sla_breached) AS sla_breaches,
    count(*) FILTER (is_escalated) AS escalations,
    round(100 * sla_breaches / tickets_resolved + 1e-9, 1) AS sla_breach_rate,
    round(100 * escalations / tickets_resolved + 1e-9, 1) AS escalation_rate
FROM (SELECT *, strftime(created_at, '%Y-%W') AS ticket_week FROM tickets_upsert)
LEFT JOIN current_agents USING (agent_id)
WHERE status IN ('solved', 'closed')
GROUP BY agent_id, agent_first_name, agent_last_name, agent_level, assigned_team, ticket_week
