WITH outputs AS (
    SELECT * REPLACE (
        if(isnan(category_confidence), NULL, category_confidence) AS category_confidence,
        if(isnan(escalation_probability), NULL, escalation_probability) AS escalation_probability
    )
    FROM model_scores
)
SELECT
    * EXCLUDE (scored_at),
    (escalation_probability > 0.5)::BIGINT AS escalation_prediction,
    if(escalation_probability > 0 AND escalation_probability <= 1,
        ['low', 'medium', 'high', 'critical'][ceil(4 * escalation_probability)::INTEGER],
        'nan') AS escalation_risk_tier,
    make_timestamp(epoch_us(scored_at)) AS scored_at
FROM outputs
