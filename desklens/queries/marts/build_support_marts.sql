-- uses: dq_staging_checks dq_mart_checks
WITH models (model, layer, materialized, row_count) AS (
    SELECT 'stg_agents', 'staging', 'view', count(*) FROM agents
    UNION ALL SELECT 'stg_agent_team_history', 'staging', 'view', count(*) FROM agent_team_history
    UNION ALL SELECT 'stg_customers', 'staging', 'view', count(*) FROM customers
    UNION ALL SELECT 'stg_tickets', 'staging', 'view', count(*) FROM tickets
    UNION ALL SELECT 'stg_ticket_comments', 'staging', 'view', count(*) FROM ticket_comments
    UNION ALL SELECT 'dim_agents', 'marts', 'table', count(*) FROM dim_agents
    UNION ALL SELECT 'fct_tickets', 'marts', 'table', count(*) FROM tickets
    UNION ALL SELECT 'fct_agent_performance', 'marts', 'table', count(*) FROM fct_agent_performance
    UNION ALL SELECT 'fct_customer_health', 'marts', 'table', count(*) FROM customers
)
SELECT models.*, count(*) AS checks, count(*) FILTER (NOT passed) AS failed_checks
FROM models JOIN (FROM dq_staging_checks UNION ALL FROM dq_mart_checks) ON model = table_name
GROUP BY ALL
