-- uses: stg_tickets
WITH spans AS (
    SELECT
        sla_breached,
        if(min(csat_score) = max(csat_score), 0.5, 0) AS margin,
        min(csat_score) - margin AS low,
        max(csat_score) + margin AS high
    FROM stg_tickets
    WHERE csat_score IS NOT NULL AND sla_breached IS NOT NULL
    GROUP BY sla_breached
),
bins AS (
    SELECT
        sla_breached,
        bin::INTEGER AS bin,
        low + (high - low) * (bin - 1) / 20 AS bin_low,
        low + (high - low) * bin / 20 AS bin_high
    FROM (SELECT *, unnest(generate_series(1, 20)) AS bin FROM spans)
)
SELECT b.*, count(csat_score) AS tickets
FROM bins b
LEFT JOIN stg_tickets t
    ON t.sla_breached = b.sla_breached
    AND csat_score >= bin_low - 1e-9
    AND (csat_score < bin_high - 1e-9 OR bin = 20)
GROUP BY ALL
