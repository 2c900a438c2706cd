-- Name, level and team of each known agent that has a current period.
-- uses: stg_agents stg_agent_team_history
SELECT
    agent_id,
    a.first_name AS agent_first_name,
    a.last_name AS agent_last_name,
    a.agent_level,
    h.team AS assigned_team
FROM stg_agent_team_history h JOIN stg_agents a USING (agent_id)
WHERE h.is_current
QUALIFY row_number() OVER (
    PARTITION BY agent_id ORDER BY effective_from DESC NULLS LAST, history_id DESC) = 1
