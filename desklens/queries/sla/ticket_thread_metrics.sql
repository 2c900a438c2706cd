-- uses: stg_tickets stg_ticket_comments
WITH spoken AS (
    SELECT DISTINCT ticket_id, comment_id, author_type, created_at
    FROM stg_ticket_comments
    WHERE author_type IN ('customer', 'agent') AND created_at IS NOT NULL
),
starts AS (
    FROM spoken
    QUALIFY author_type IS DISTINCT FROM
        lag(author_type) OVER (PARTITION BY ticket_id ORDER BY created_at, comment_id)
),
turns AS (
    SELECT
        ticket_id,
        comment_id,
        CASE WHEN author_type = 'agent'
            THEN date_diff('microsecond', lag(created_at) OVER thread, created_at) / 3.6e9
        END AS wait,
        author_type = 'customer' AND lead(comment_id) OVER thread IS NULL AS unanswered
    FROM starts
    WINDOW thread AS (PARTITION BY ticket_id ORDER BY created_at, comment_id)
)
SELECT
    ticket_id, category, sla_breached,
    count(*) FILTER (author_type = 'customer') AS customer_comments,
    count(*) FILTER (author_type = 'agent') AS agent_comments,
    count(wait) AS replies,
    avg(wait) AS avg_wait_hours,
    max(wait) AS max_wait_hours,
    max(spoken.created_at) FILTER (unanswered) AS waiting_since
FROM stg_tickets LEFT JOIN spoken USING (ticket_id) LEFT JOIN turns USING (ticket_id, comment_id)
GROUP BY ticket_id, category, sla_breached
