-- The staging columns that have a list of accepted labels, and the raw column behind each.
FROM (VALUES
    ('agents', 'level', 'agent_level', ['junior', 'mid', 'senior']),
    ('agents', 'team', 'team', ['billing', 'technical', 'general', 'escalations']),
    ('customers', 'plan', 'plan', ['free', 'starter', 'pro', 'enterprise']),
    ('tickets', 'priority', 'priority', ['low', 'normal', 'high', 'urgent']),
    ('tickets', 'status', 'status', ['open', 'pending', 'solved', 'closed']),
    ('ticket_comments', 'author_type', 'author_type', ['agent', 'customer'])
) AS listed (raw_table, raw_column, column_name, accepted)
