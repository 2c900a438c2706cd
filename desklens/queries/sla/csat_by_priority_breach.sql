-- uses: stg_tickets
SELECT priority, sla_breached, count(*) AS tickets, avg(csat_score) AS mean_csat
FROM stg_tickets
WHERE csat_score IS NOT NULL AND priority IS NOT NULL AND sla_breached IS NOT NULL
GROUP BY ALL
