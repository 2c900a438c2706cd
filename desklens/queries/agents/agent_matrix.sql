-- uses: agent_summary
SELECT
    agent_id, agent_level, total_resolved, avg_csat, avg_breach_rate,
    median(avg_csat) OVER () AS median_csat,
    median(avg_breach_rate) OVER () AS median_breach_rate,
    if(avg_csat >= median_csat - 1e-9,
        if(avg_breach_rate <= median_breach_rate + 1e-9, 'star', 'investigate'),
        if(avg_breach_rate <= median_breach_rate + 1e-9, 'unusual', 'at_risk')) AS quadrant
FROM agent_summary
WHERE avg_csat IS NOT NULL AND avg_breach_rate IS NOT NULL
