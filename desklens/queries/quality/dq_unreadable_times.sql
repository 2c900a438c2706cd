-- uses: raw_cells
SELECT table_name, column_name, row_id, value AS raw_value, count(*) AS occurrences
FROM raw_cells
WHERE value IS NOT NULL AND CASE
    WHEN column_name IN ('hire_date', 'effective_from', 'effective_to')
        THEN try_cast(regexp_extract(value, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
    WHEN column_name IN ('created_at', 'first_response_at', 'resolved_at')
        THEN try_cast(regexp_extract(value || 'Z', '^\d{4}-.{5}[T ].{8}[.\d]*(Z|[+-].{5})')
            AS TIMESTAMPTZ) IS NULL
END
GROUP BY ALL
