-- uses: breach_by_priority team_mean_rates csat_ttest
SELECT
    count(*) AS total_tickets,
    count(*) FILTER (sla_breached) AS breached_tickets,
    round(100 * breached_tickets / nullif(total_tickets, 0) + 1e-9, 1) AS breach_rate,
    (
        SELECT first(p.priority ORDER BY p.breach_rate DESC, p.priority)
        FROM breach_by_priority p
        WHERE display_order IS NOT NULL AND p.breach_rate IS NOT NULL
    ) AS worst_priority,
    (
        SELECT min(assigned_team)
        FROM team_mean_rates m
        WHERE m.breach_rate >= (SELECT max(r.breach_rate) FROM team_mean_rates r) - 1e-9
    ) AS worst_team,
    (SELECT round(mean_within + 1e-9, 3) FROM csat_ttest) AS within_mean_csat,
    (SELECT round(mean_breached + 1e-9, 3) FROM csat_ttest) AS breached_mean_csat,
    (SELECT c.significant FROM csat_ttest c) AS significant
FROM tickets
