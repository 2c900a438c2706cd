-- uses: raw_cells staging_labels
SELECT 'stg_' || raw_table AS table_name, l.column_name, value, count(*) AS occurrences
FROM raw_cells c JOIN staging_labels l ON c.table_name = raw_table AND c.column_name = raw_column
WHERE NOT list_contains(accepted, value)
GROUP BY ALL
