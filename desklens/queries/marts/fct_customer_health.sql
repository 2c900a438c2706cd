-- uses: stg_customers fct_tickets
WITH accounts AS (
    SELECT *, date_diff('month', created_at::DATE, DATE '2025-12-31') AS age FROM stg_customers
)
SELECT
    c.customer_id, c.company_name, c.plan, c.country, c.mrr,
    c.created_at AS customer_since,
    count(t.ticket_id) AS total_tickets,
    count(*) FILTER (t.is_resolved) AS resolved_tickets,
    count(*) FILTER (t.is_escalated) AS escalated_tickets,
    count(*) FILTER (t.sla_breached IS NOT NULL) AS sla_breached_tickets,
    count(*) FILTER (t.priority = 'urgent') AS urgent_tickets,
    avg(t.csat_score) AS avg_csat,
    avg(t.resolution_hours) AS avg_resolution_hours,
    min(t.created_at) AS first_ticket_at,
    max(t.created_at) AS last_ticket_at,
    first(t.csat_score ORDER BY t.created_at DESC NULLS LAST, t.ticket_id DESC)
        FILTER (t.csat_score IS NOT NULL) AS latest_csat,
    if(total_tickets > 0, count(DISTINCT t.ticket_date), NULL) AS days_with_tickets,
    round(100 * escalated_tickets / nullif(total_tickets, 0) + 1e-9, 1) AS escalation_rate,
    round(100 * sla_breached_tickets / nullif(total_tickets, 0) + 1e-9, 1) AS sla_breach_rate,
    round(nullif(total_tickets, 0) / nullif(c.age, 0) + sign(c.age) * 1e-9, 2) AS tickets_per_month,
    CASE
        WHEN escalated_tickets > 2 OR avg_csat < 2.5 - 1e-9 THEN 'at_risk'
        WHEN escalated_tickets > 0 OR avg_csat < 3.5 - 1e-9 THEN 'needs_attention'
        ELSE 'healthy'
    END AS health_tier
FROM accounts c LEFT JOIN fct_tickets t ON t.customer_id = c.customer_id
GROUP BY c.customer_id, c.company_name, c.plan, c.country, c.mrr, c.created_at, c.age
