-- uses: dim_agents fct_tickets fct_agent_performance fct_customer_health fct_ticket_scores
WITH keys (table_name, column_name, ids) AS (
    SELECT 'dim_agents', 'agent_key', list(agent_key) FROM dim_agents
    UNION ALL SELECT 'fct_tickets', 'ticket_id', list(ticket_id) FROM fct_tickets
    UNION ALL SELECT 'fct_agent_performance', 'performance_key', list(performance_key)
        FROM fct_agent_performance
    UNION ALL SELECT 'fct_customer_health', 'customer_id', list(customer_id)
        FROM fct_customer_health
    UNION ALL SELECT 'fct_ticket_scores', 'ticket_id', list(ticket_id) FROM fct_ticket_scores
),
key_counts AS (
    SELECT table_name, id, count(*) AS copies
    FROM (SELECT table_name, unnest(ids) AS id FROM keys)
    GROUP BY ALL
),
counted (table_name, column_name, check_type, failures) AS (
    SELECT table_name, column_name, 'unique', count(id) FILTER (copies > 1)
    FROM keys LEFT JOIN key_counts USING (table_name) GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'not_null', coalesce(max(copies) FILTER (id IS NULL), 0)
    FROM keys LEFT JOIN key_counts USING (table_name) GROUP BY ALL
    UNION ALL
    SELECT 'dim_agents', 'agent_id', 'not_null', count(*) FROM dim_agents WHERE agent_id IS NULL
    UNION ALL
    SELECT 'fct_agent_performance', 'agent_id', 'not_null', count(*)
    FROM fct_agent_performance WHERE agent_id IS NULL
    UNION ALL
    SELECT 'fct_ticket_scores', 'predicted_category', 'not_null', count(*)
    FROM fct_ticket_scores WHERE predicted_category IS NULL
    UNION ALL
    SELECT 'dim_agents', 'assigned_team', 'accepted_values', count(DISTINCT assigned_team)
    FROM dim_agents WHERE assigned_team NOT IN ('billing', 'technical', 'general', 'escalations')
    UNION ALL
    SELECT 'fct_tickets', 'sla_performance', 'accepted_values', count(DISTINCT sla_performance)
    FROM fct_tickets
    WHERE sla_performance NOT IN ('within_sla', 'slightly_breached', 'severely_breached')
    UNION ALL
    SELECT 'fct_customer_health', 'health_tier', 'accepted_values', count(DISTINCT health_tier)
    FROM fct_customer_health
    WHERE health_tier NOT IN ('at_risk', 'needs_attention', 'no_contact', 'healthy')
    UNION ALL
    SELECT
        'fct_ticket_scores', 'escalation_risk_tier', 'accepted_values',
        count(DISTINCT escalation_risk_tier)
    FROM fct_ticket_scores
    WHERE escalation_risk_tier NOT IN ('low', 'medium', 'high', 'critical', 'nan')
)
SELECT *, failures = 0 AS passed FROM counted
