-- uses: stg_ticket_comments
SELECT DISTINCT ON (ticket_id) ticket_id, comment_id, body AS first_comment, created_at
FROM stg_ticket_comments
WHERE author_type = 'customer' AND ticket_id IS NOT NULL
ORDER BY ticket_id, created_at NULLS LAST, comment_id
