WITH orphans (table_name, column_name, missing_id) AS (
    SELECT 'agent_team_history', 'agent_id', agent_id
    FROM agent_team_history ANTI JOIN agents USING (agent_id)
    UNION ALL
    SELECT 'tickets', 'agent_id', agent_id FROM tickets ANTI JOIN agents USING (agent_id)
    UNION ALL
    SELECT 'tickets', 'customer_id', customer_id
    FROM tickets ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'ticket_comments', 'ticket_id', ticket_id
    FROM ticket_comments ANTI JOIN tickets USING (ticket_id)
    UNION ALL
    SELECT 'model_scores', 'ticket_id', ticket_id
    FROM model_scores ANTI JOIN tickets USING (ticket_id)
)
SELECT *, count(*) AS occurrences FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL
