-- uses: fct_tickets current_agents stream_ticket_state stream_comment_ingest
WITH present AS (
    SELECT ticket_id, agent_id, status, true AS changed FROM stream_ticket_state WHERE NOT is_deleted
    UNION ALL
    SELECT ticket_id, agent_id, status, false
    FROM fct_tickets ANTI JOIN stream_ticket_state USING (ticket_id)
)
SELECT
    assigned_team, status,
    count(DISTINCT ticket_id) AS tickets,
    count(DISTINCT ticket_id) FILTER (changed) AS changed_tickets,
    count(comment_id) AS comments,
    max(created_at) AS last_comment_at
FROM present
LEFT JOIN current_agents USING (agent_id)
LEFT JOIN stream_comment_ingest USING (ticket_id)
GROUP BY assigned_team, status
