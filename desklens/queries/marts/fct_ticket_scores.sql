-- uses: publish_ticket_scores fct_tickets
SELECT
    s.*,
    customer_id, agent_id,
    category AS actual_category,
    priority, channel, status,
    is_escalated AS actual_escalated,
    sla_breached, sla_performance, csat_score, customer_plan, customer_mrr,
    agent_level, assigned_team, created_at,
    predicted_category = category AS category_correct,
    (escalation_probability > 0.5 AND escalation_probability <= 1 AND customer_mrr > 500) IS TRUE
        AS is_high_value_at_risk,
    CASE
        WHEN predicted_category IN ('billing', 'bug') THEN predicted_category
        WHEN predicted_category IN ('performance', 'integration') THEN 'technical'
        ELSE 'general'
    END AS recommended_team
FROM publish_ticket_scores s LEFT JOIN fct_tickets t ON t.ticket_id = s.ticket_id
