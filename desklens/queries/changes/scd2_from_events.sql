WITH moves AS (
    SELECT
        agent_id,
        try_cast(regexp_extract(effective_from, '^\d{4}-\d\d-\d\d$') AS DATE) AS effective_from,
        max(change_id) AS change_id,
        last(team ORDER BY team_changes.change_id) AS team
    FROM team_changes
    GROUP BY ALL
)
SELECT
    *,
    lead(effective_from) OVER (PARTITION BY agent_id ORDER BY effective_from) AS effective_to,
    effective_to IS NULL AS is_current
FROM moves
WHERE effective_from IS NOT NULL
