-- uses: breach_by_team_channel
SELECT
    assigned_team,
    sum(if(channel = 'chat', breach_rate, 0)) AS chat,
    sum(if(channel = 'email', breach_rate, 0)) AS email,
    sum(if(channel = 'phone', breach_rate, 0)) AS phone,
    sum(if(channel = 'web', breach_rate, 0)) AS web
FROM breach_by_team_channel
GROUP BY ALL
