-- uses: fct_tickets
WITH lives AS (
    SELECT
        priority,
        ticket_date AS opened_on,
        CASE WHEN is_resolved THEN greatest(created_at, resolved_at)::DATE END AS closed_on,
        resolved_at IS NULL AS is_undated
    FROM fct_tickets WHERE created_at IS NOT NULL
),
ticket_days AS (
    SELECT *, opened_on + unnest(generate_series(0, coalesce(closed_on, last_day) - opened_on))::INT AS day
    FROM (SELECT *, max(greatest(opened_on, closed_on)) OVER () AS last_day FROM lives)
)
SELECT
    day, priority,
    count(*) FILTER (day = opened_on) AS opened,
    count(*) FILTER (day = closed_on AND NOT is_undated) AS resolved,
    count(*) FILTER (day = closed_on AND is_undated) AS resolved_undated,
    count(*) FILTER (day IS DISTINCT FROM closed_on) AS backlog
FROM ticket_days
GROUP BY day, priority
