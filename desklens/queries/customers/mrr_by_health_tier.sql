-- uses: fct_customer_health_corrected
WITH tiers AS (
    SELECT
        plan, health_tier,
        count(*) AS customers,
        sum(total_tickets)::BIGINT AS tickets,
        coalesce(sum(mrr), 0) AS total_mrr
    FROM fct_customer_health_corrected
    GROUP BY ALL
)
SELECT *, 100 * total_mrr / nullif(sum(total_mrr) OVER (PARTITION BY plan), 0) AS plan_mrr_pct
FROM tiers
