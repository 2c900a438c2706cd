-- uses: fct_agent_performance
SELECT
    agent_id, agent_first_name, agent_last_name, agent_level, assigned_team,
    sum(tickets_resolved)::BIGINT AS total_resolved,
    round(avg(avg_csat_score) + 1e-9, 2) AS avg_csat,
    round(avg(sla_breach_rate) + 1e-9, 1) AS avg_breach_rate,
    round(avg(escalation_rate) + 1e-9, 1) AS avg_escalation_rate,
    round(avg(avg_resolution_hours) + sign(avg(avg_resolution_hours)) * 1e-9, 1)
        AS avg_resolution_hours
FROM fct_agent_performance
GROUP BY ALL
