-- uses: stg_agents stg_agent_team_history
SELECT
    md5(history_id) AS agent_key,
    a.* EXCLUDE (team, created_at),
    h.team AS assigned_team,
    h.* EXCLUDE (history_id, agent_id, team),
    coalesce(effective_to, DATE '2025-12-31') - effective_from AS days_in_role,
    effective_from - hire_date AS tenure_days_at_assignment
FROM stg_agents a JOIN stg_agent_team_history h ON a.agent_id = h.agent_id
