SELECT
    comment_id, ticket_id, author_type, body,
    try_cast(regexp_extract(created_at || 'Z', '^\d{4}-.{5}[T ].{8}[.\d]*(Z|[+-].{5})')
        AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at
FROM ticket_comments
