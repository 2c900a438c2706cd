-- uses: dq_source_checks dq_unaccepted_values
SELECT 'stg_' || table_name AS table_name, column_name, check_type, failures, passed
FROM dq_source_checks JOIN source_keys USING (table_name, column_name)
WHERE is_unique
UNION ALL
SELECT 'stg_' || raw_table, l.column_name, 'accepted_values', count(value), count(value) = 0
FROM staging_labels l
LEFT JOIN dq_unaccepted_values v
    ON v.table_name = 'stg_' || raw_table AND v.column_name = l.column_name
GROUP BY ALL
