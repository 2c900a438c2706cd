-- uses: agent_summary level_performance team_performance
SELECT
    (SELECT count(*) FROM agent_summary) AS total_agents,
    (
        SELECT first(assigned_team ORDER BY t.avg_csat DESC, assigned_team)
        FROM team_performance t
        WHERE t.avg_csat IS NOT NULL
    ) AS highest_csat_team,
    (
        SELECT first(assigned_team ORDER BY t.avg_breach_rate DESC, assigned_team)
        FROM team_performance t
    ) AS highest_breach_team,
    first(agent_level ORDER BY avg_csat DESC, agent_level)
        FILTER (agent_level IS NOT NULL AND avg_csat IS NOT NULL) AS best_level,
    round(max(avg_csat) FILTER (agent_level = 'senior')
        - max(avg_csat) FILTER (agent_level = 'junior'), 2) AS csat_gap,
    round(max(avg_breach_rate) FILTER (agent_level = 'junior')
        - max(avg_breach_rate) FILTER (agent_level = 'senior'), 1) AS breach_rate_gap_pts
FROM level_performance
