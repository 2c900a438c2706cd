-- uses: fct_customer_health
SELECT
    customer_id, plan, mrr, total_tickets, escalated_tickets, avg_csat, last_ticket_at, health_tier
FROM fct_customer_health
WHERE total_tickets > 0
