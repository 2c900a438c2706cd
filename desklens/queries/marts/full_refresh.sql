-- uses: dim_agents fct_agent_performance ml_training_set
SELECT 'agents' AS table_name, 1 AS stage, count(*) AS row_count FROM agents
UNION ALL SELECT 'agent_team_history', 1, count(*) FROM agent_team_history
UNION ALL SELECT 'customers', 1, count(*) FROM customers
UNION ALL SELECT 'tickets', 1, count(*) FROM tickets
UNION ALL SELECT 'ticket_comments', 1, count(*) FROM ticket_comments
UNION ALL SELECT 'dim_agents', 2, count(*) FROM dim_agents
UNION ALL SELECT 'fct_tickets', 2, count(*) FROM tickets
UNION ALL SELECT 'fct_agent_performance', 2, count(*) FROM fct_agent_performance
UNION ALL SELECT 'fct_customer_health', 2, count(*) FROM customers
UNION ALL SELECT 'ticket_ml_scores', 3, count(*) FROM ml_training_set
UNION ALL SELECT 'fct_ticket_scores', 4, count(*) FROM ml_training_set
