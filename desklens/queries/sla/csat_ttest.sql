-- The tail of Student's density is summed over a grid that widens exponentially from |t|.
-- uses: stg_tickets
WITH moments AS (
    SELECT
        count(csat_score) FILTER (NOT sla_breached) AS n_within,
        count(csat_score) FILTER (sla_breached) AS n_breached,
        avg(csat_score) FILTER (NOT sla_breached) AS mean_within,
        avg(csat_score) FILTER (sla_breached) AS mean_breached,
        var_samp(csat_score) FILTER (NOT sla_breached) AS variance_within,
        var_samp(csat_score) FILTER (sla_breached) AS variance_breached,
        (n_within - 1) * variance_within + (n_breached - 1) * variance_breached AS squares,
        if(squares > 0, n_within + n_breached - 2, NULL) AS df,
        if(squares > 0,
            (mean_within - mean_breached) / sqrt(squares / df * (1 / n_within + 1 / n_breached)),
            NULL) AS t
    FROM stg_tickets
),
grid AS (
    SELECT t, df, exp(unnest(range(-800, 800)) / 20) AS beyond FROM moments
),
tail AS (
    SELECT 2 * sum(beyond / 20 / sqrt(df * pi()) * exp(
        lgamma((df + 1) / 2) - lgamma(df / 2) - (df + 1) / 2 * ln(1 + (abs(t) + beyond) ** 2 / df)
    )) AS p
    FROM grid
)
SELECT
    * EXCLUDE (squares, df, t),
    t AS t_statistic,
    df AS degrees_of_freedom,
    (SELECT if(p < 1e-100, 0, p) FROM tail) AS p_value,
    (SELECT p < 0.05 FROM tail) AS significant
FROM moments
