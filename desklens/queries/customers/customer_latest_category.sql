-- uses: stg_tickets
WITH counted AS (
    SELECT *, count(category) OVER (PARTITION BY customer_id, category) AS in_category
    FROM stg_tickets
    WHERE customer_id IS NOT NULL
)
SELECT
    customer_id,
    last(ticket_id ORDER BY created_at NULLS FIRST, ticket_id) AS latest_ticket_id,
    last(category ORDER BY created_at NULLS FIRST, ticket_id) AS latest_category,
    last(csat_score ORDER BY created_at NULLS FIRST, ticket_id)
        FILTER (csat_score IS NOT NULL) AS latest_csat,
    first(category ORDER BY in_category DESC, category) AS most_common_category
FROM counted
GROUP BY customer_id
