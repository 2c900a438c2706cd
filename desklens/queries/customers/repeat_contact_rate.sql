-- uses: stg_tickets
WITH dated AS (
    SELECT
        customer_id,
        created_at::DATE AS day,
        count(*) OVER (PARTITION BY customer_id, created_at::DATE) AS that_day
    FROM stg_tickets
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT
    customer_id,
    count(*) AS tickets,
    count(DISTINCT day) AS days_with_tickets,
    count(DISTINCT day) FILTER (that_day > 1) AS repeat_days,
    max(that_day) AS max_tickets_per_day,
    round(100 * (count(*) - days_with_tickets) / count(*) + 1e-9, 1) AS repeat_contact_rate
FROM dated
GROUP BY customer_id
