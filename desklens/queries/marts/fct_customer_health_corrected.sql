-- uses: fct_customer_health
WITH recounted AS (
    SELECT *, (
        SELECT count(*) FROM tickets t WHERE t.customer_id = h.customer_id AND t.sla_breached
    ) AS breaches
    FROM fct_customer_health h
)
SELECT * EXCLUDE (breaches) REPLACE (
    breaches AS sla_breached_tickets,
    round(100 * breaches / nullif(total_tickets, 0) + 1e-9, 1) AS sla_breach_rate,
    if(total_tickets = 0, 'no_contact', health_tier) AS health_tier
)
FROM recounted
