-- Each usable escalation probability with what really happened.
SELECT escalation_probability AS probability, is_escalated
FROM model_scores JOIN tickets USING (ticket_id)
WHERE NOT isnan(escalation_probability) AND is_escalated IS NOT NULL
