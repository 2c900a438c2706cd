-- uses: fct_tickets
SELECT
    assigned_team, channel,
    count(*) AS tickets,
    round(100 * count(*) FILTER (sla_breached) / count(*) + 1e-9, 1) AS breach_rate,
    round(avg(csat_score) + 1e-9, 2) AS avg_csat
FROM fct_tickets
WHERE assigned_team IS NOT NULL
GROUP BY ALL
