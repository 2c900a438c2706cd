-- uses: breach_by_team_channel
SELECT assigned_team, avg(breach_rate) AS breach_rate, avg(avg_csat) AS avg_csat
FROM breach_by_team_channel
GROUP BY ALL
