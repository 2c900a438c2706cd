-- uses: stg_tickets current_agents stg_customers
SELECT
    t.*,
    a.* EXCLUDE (agent_id),
    company_name,
    plan AS customer_plan,
    country AS customer_country,
    mrr AS customer_mrr,
    t.created_at::DATE AS ticket_date,
    year(t.created_at) AS ticket_year,
    month(t.created_at) AS ticket_month,
    strftime(t.created_at, '%Y-%W') AS ticket_week,
    (status IN ('solved', 'closed')) IS TRUE AS is_resolved,
    if(sla_breached IS FALSE, 'within_sla',
        if(first_response_hours <= 1.5 * sla_target_hours, 'slightly_breached', 'severely_breached')
    ) AS sla_performance,
    round(100 * first_response_hours / nullif(sla_target_hours, 0)
        + sign(first_response_hours * sla_target_hours) * 1e-9, 1) AS sla_usage_pct
FROM stg_tickets t
LEFT JOIN current_agents a ON a.agent_id = t.agent_id
LEFT JOIN stg_customers c ON c.customer_id = t.customer_id
