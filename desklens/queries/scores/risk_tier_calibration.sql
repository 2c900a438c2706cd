-- uses: publish_ticket_scores
SELECT
    escalation_risk_tier,
    count(*) AS tickets,
    count(*) FILTER (is_escalated) AS escalated,
    round(100 * avg(escalation_probability) + sign(avg(escalation_probability)) * 1e-9, 1)
        AS predicted_rate,
    round(100 * escalated / count(*) + 1e-9, 1) AS escalation_rate
FROM publish_ticket_scores JOIN tickets USING (ticket_id)
WHERE is_escalated IS NOT NULL
GROUP BY escalation_risk_tier
