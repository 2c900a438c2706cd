-- uses: fct_tickets stg_agent_team_history
SELECT
    ticket_id, t.agent_id, ticket_date, history_id,
    team AS team_at_ticket,
    assigned_team AS current_team,
    team <> assigned_team AS team_differs
FROM fct_tickets t
LEFT JOIN (FROM stg_agent_team_history SEMI JOIN agents USING (agent_id)) h
    ON h.agent_id = t.agent_id
    AND effective_from <= ticket_date
    AND ticket_date < coalesce(effective_to, 'infinity'::DATE)
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY effective_from DESC, history_id DESC) = 1
