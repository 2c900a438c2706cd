-- uses: stg_tickets stg_customers
SELECT
    plan,
    (mrr > 500) IS TRUE AS is_high_value,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (sla_breached) AS breached_customers,
    count(*) AS tickets,
    round(100 * count(*) FILTER (sla_breached) / count(*) + 1e-9, 1) AS breach_rate,
    round(avg(csat_score) + 1e-9, 2) AS avg_csat
FROM stg_tickets JOIN stg_customers USING (customer_id)
GROUP BY ALL
