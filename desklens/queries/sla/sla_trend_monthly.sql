-- uses: stg_tickets
SELECT
    strftime(created_at, '%Y-%m') AS month,
    count(*) AS total_tickets,
    round(100 * count(*) FILTER (sla_breached) / count(*) + 1e-9, 1) AS breach_rate,
    round(avg(first_response_hours) + sign(avg(first_response_hours)) * 1e-9, 2)
        AS avg_response_hours,
    round(avg(csat_score) + 1e-9, 2) AS avg_csat
FROM stg_tickets
GROUP BY ALL
