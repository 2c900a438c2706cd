-- uses: fct_agent_performance
SELECT
    ticket_week, assigned_team,
    sum(tickets_resolved)::BIGINT AS tickets_resolved,
    round(avg(avg_csat_score) + 1e-9, 2) AS avg_csat,
    round(avg(sla_breach_rate) + 1e-9, 1) AS breach_rate
FROM fct_agent_performance
WHERE assigned_team IS NOT NULL
GROUP BY ALL
