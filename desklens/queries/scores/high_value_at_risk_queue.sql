-- uses: fct_ticket_scores
SELECT
    ticket_id, customer_id, customer_mrr, escalation_probability, escalation_risk_tier,
    recommended_team,
    row_number() OVER (
        PARTITION BY recommended_team
        ORDER BY escalation_probability DESC, customer_mrr DESC, ticket_id) AS queue_position
FROM fct_ticket_scores
WHERE is_high_value_at_risk AND (status IN ('solved', 'closed')) IS NOT TRUE
