-- uses: fct_ticket_scores
SELECT
    recommended_team, assigned_team,
    count(*) AS tickets,
    count(*) FILTER (category_correct) AS category_correct,
    round(100 * count(*) FILTER (sla_breached) / count(*) + 1e-9, 1) AS breach_rate,
    round(100 * count(*) FILTER (actual_escalated) / count(*) + 1e-9, 1) AS escalation_rate
FROM fct_ticket_scores SEMI JOIN tickets USING (ticket_id)
GROUP BY ALL
