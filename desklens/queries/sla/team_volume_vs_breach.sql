-- uses: fct_tickets
WITH team_weeks AS (
    SELECT assigned_team, count(*) AS volume, 100 * count(*) FILTER (sla_breached) / volume AS rate
    FROM fct_tickets
    WHERE assigned_team IS NOT NULL AND ticket_week IS NOT NULL
    GROUP BY assigned_team, ticket_week
)
SELECT
    assigned_team,
    count(*) AS weeks,
    avg(volume) AS avg_weekly_tickets,
    avg(rate) AS avg_weekly_breach_rate,
    CASE WHEN count(DISTINCT volume) > 1 AND count(DISTINCT rate) > 1
        THEN round(corr(volume, rate) + sign(corr(volume, rate)) * 1e-9, 6) END AS correlation
FROM team_weeks
GROUP BY ALL
