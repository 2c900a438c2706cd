-- uses: publish_ticket_scores
SELECT escalation_risk_tier, count(*) AS tickets FROM publish_ticket_scores GROUP BY ALL
