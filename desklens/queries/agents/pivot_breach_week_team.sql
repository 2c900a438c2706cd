-- uses: weekly_team_trend
SELECT
    ticket_week,
    max(breach_rate) FILTER (assigned_team = 'billing') AS billing,
    max(breach_rate) FILTER (assigned_team = 'escalations') AS escalations,
    max(breach_rate) FILTER (assigned_team = 'general') AS general,
    max(breach_rate) FILTER (assigned_team = 'technical') AS technical
FROM weekly_team_trend
GROUP BY ALL
