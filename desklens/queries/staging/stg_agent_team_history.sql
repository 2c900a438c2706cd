SELECT
    history_id, agent_id, team,
    try_cast(regexp_extract(effective_from, '^\d{4}-\d\d-\d\d$') AS DATE) AS effective_from,
    try_cast(regexp_extract(effective_to, '^\d{4}-\d\d-\d\d$') AS DATE) AS effective_to,
    is_current
FROM agent_team_history
