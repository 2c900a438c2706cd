-- uses: agent_summary
SELECT
    row_number() OVER (ORDER BY avg_csat DESC NULLS LAST, agent_id NULLS LAST)::INTEGER AS rank,
    agent_id, agent_first_name, agent_last_name, agent_level, assigned_team,
    avg_csat, avg_breach_rate, total_resolved
FROM agent_summary
QUALIFY rank <= 10
