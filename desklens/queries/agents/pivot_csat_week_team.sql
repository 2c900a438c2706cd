-- uses: weekly_team_trend
SELECT
    ticket_week,
    max(avg_csat) FILTER (assigned_team = 'billing') AS billing,
    max(avg_csat) FILTER (assigned_team = 'escalations') AS escalations,
    max(avg_csat) FILTER (assigned_team = 'general') AS general,
    max(avg_csat) FILTER (assigned_team = 'technical') AS technical
FROM weekly_team_trend
GROUP BY ALL
