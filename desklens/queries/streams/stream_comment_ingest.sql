-- uses: stg_ticket_comments
SELECT DISTINCT *, created_at::DATE AS comment_date
FROM stg_ticket_comments
WHERE ticket_id IS NOT NULL AND created_at IS NOT NULL
