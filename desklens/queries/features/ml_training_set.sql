-- uses: stg_tickets first_customer_comment
SELECT
    ticket_id, category, priority, channel, is_escalated, sla_breached, csat_score, status,
    first_comment
FROM stg_tickets JOIN first_customer_comment USING (ticket_id)
WHERE first_comment IS NOT NULL
