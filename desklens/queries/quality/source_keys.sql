-- The raw columns that must be filled, and whether each must be unique too.
FROM (VALUES
    ('agents', 'agent_id', true),
    ('agent_team_history', 'history_id', true),
    ('agent_team_history', 'agent_id', false),
    ('customers', 'customer_id', true),
    ('tickets', 'ticket_id', true),
    ('tickets', 'customer_id', false),
    ('tickets', 'agent_id', false),
    ('ticket_comments', 'comment_id', true),
    ('ticket_comments', 'ticket_id', false)
) AS listed (table_name, column_name, is_unique)
