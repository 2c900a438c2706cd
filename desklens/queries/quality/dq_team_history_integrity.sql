-- uses: stg_agent_team_history
WITH chained AS (
    SELECT *, lead(effective_from) OVER (
        PARTITION BY agent_id, effective_from IS NULL
        ORDER BY effective_from, effective_to NULLS LAST, history_id) AS next_from
    FROM stg_agent_team_history
)
SELECT
    agent_id,
    count(history_id) AS periods,
    count(*) FILTER (is_current) AS current_rows,
    count(history_id) FILTER (effective_from IS NULL) AS undated_rows,
    count(next_from) FILTER (effective_to < next_from) AS gap_count,
    count(next_from) FILTER (effective_to > next_from OR effective_to IS NULL) AS overlap_count,
    current_rows = 1 AND undated_rows + gap_count + overlap_count = 0 AS is_valid
FROM agents LEFT JOIN chained USING (agent_id)
GROUP BY agent_id
