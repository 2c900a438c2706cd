-- uses: raw_cells
SELECT
    table_name, column_name,
    ordinal_position::INTEGER AS position,
    replace(lower(c.data_type), 'varchar', 'string') AS data_type,
    count(cell.column_name) AS row_count,
    count(cell.column_name) FILTER (value IS NULL OR c.data_type = 'DOUBLE' AND value LIKE '%nan')
        AS null_count
FROM information_schema.columns c LEFT JOIN raw_cells cell USING (table_name, column_name)
WHERE table_name IN ('agents', 'agent_team_history', 'customers', 'tickets', 'ticket_comments')
GROUP BY ALL
