-- uses: tickets_team_asof
WITH roles AS (
    SELECT
        unnest([current_team, team_at_ticket]) AS team, unnest([true, false]) AS today, sla_breached
    FROM tickets_team_asof JOIN tickets USING (ticket_id)
)
SELECT
    team,
    count(*) FILTER (today) AS current_tickets,
    round(100 * count(*) FILTER (today AND sla_breached) / nullif(current_tickets, 0) + 1e-9, 1)
        AS current_breach_rate,
    count(*) FILTER (NOT today) AS asof_tickets,
    round(100 * count(*) FILTER (NOT today AND sla_breached) / nullif(asof_tickets, 0) + 1e-9, 1)
        AS asof_breach_rate
FROM roles
GROUP BY team
