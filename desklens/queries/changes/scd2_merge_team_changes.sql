-- uses: scd2_from_events stg_agent_team_history
WITH earlier AS (
    SELECT
        'history' AS origin,
        history_id AS source_id,
        * EXCLUDE (history_id),
        effective_from IS NOT NULL AND agent_id IN (SELECT agent_id FROM scd2_from_events) AS pooled
    FROM stg_agent_team_history
),
survivors AS (
    FROM (
        SELECT origin, source_id, agent_id, team, effective_from FROM earlier WHERE pooled
        UNION ALL
        SELECT 'change', change_id::VARCHAR, agent_id, team, effective_from FROM scd2_from_events
    )
    QUALIFY row_number() OVER (
        PARTITION BY agent_id, effective_from ORDER BY origin = 'change' DESC, source_id DESC) = 1
)
SELECT * EXCLUDE (pooled) FROM earlier WHERE NOT pooled
UNION ALL
SELECT
    *,
    lead(effective_from) OVER (PARTITION BY agent_id ORDER BY effective_from) AS effective_to,
    effective_to IS NULL
FROM survivors
