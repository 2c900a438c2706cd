WITH cells AS (
    SELECT priority, sla_breached, count(*) AS tickets, count(*) FILTER (is_escalated) AS escalated
    FROM tickets
    WHERE is_escalated IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    round(100 * escalated / tickets + 1e-9, 1) AS escalation_rate,
    round(escalated / tickets * sum(tickets) OVER () / nullif(sum(escalated) OVER (), 0) + 1e-9, 2)
        AS lift
FROM cells
