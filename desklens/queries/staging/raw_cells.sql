-- Every value of the five raw tables as text, with its table, column and row.
WITH all_cells AS (
    FROM (SELECT 'agents' AS table_name, agent_id AS row_id, COLUMNS(*)::VARCHAR FROM agents)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
    UNION ALL
    FROM (SELECT 'agent_team_history' AS t, history_id AS r, COLUMNS(*)::VARCHAR
        FROM agent_team_history)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, r))))
    UNION ALL
    FROM (SELECT 'customers' AS t, customer_id AS r, COLUMNS(*)::VARCHAR FROM customers)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, r))))
    UNION ALL
    FROM (SELECT 'tickets' AS t, ticket_id AS r, COLUMNS(*)::VARCHAR FROM tickets)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, r))))
    UNION ALL
    FROM (SELECT 'ticket_comments' AS t, comment_id AS r, COLUMNS(*)::VARCHAR FROM ticket_comments)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (t, r))))
)
SELECT table_name, column_name, row_id, value FROM all_cells
