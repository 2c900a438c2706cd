"""Build the score table, score mart and work queues from model outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from desklens import domain
from desklens.functions import rules
from desklens.functions.casts import number_sql
from desklens.functions.dates import format_year_month, to_utc_date
from desklens.functions.numeric import flag_rate, rounded_percent, round_half_up
from desklens.operators.joins import broadcast_if_small, skew_safe_join
from desklens.operators.ordering import with_row_number
from desklens.sources.schemas import LANDING_SCHEMAS, TICKET_ML_SCORES, enforce_schema


def ticket_ml_scores(model_outputs: DataFrame) -> DataFrame:
    """Add the escalation prediction and risk tier to model outputs and enforce the score schema."""
    return enforce_schema(
        model_outputs.withColumns(_decision_columns()),
        TICKET_ML_SCORES,
        "ticket_ml_scores",
    )


def normalize_external_scores(scores: DataFrame) -> DataFrame:
    """Conform an external score table to the score schema, or raise ``SchemaError``.

    Existing escalation prediction and risk tier columns are kept; missing ones are derived.
    """
    enforce_schema(scores, LANDING_SCHEMAS["model_scores"], "the score table")
    numeric_cols = ("category_confidence", "escalation_probability")
    cleaned = scores.withColumns(
        {name: expr(number_sql(name)) for name in numeric_cols}
    )
    missing_cols = {
        name: rule
        for name, rule in _decision_columns().items()
        if name not in scores.columns
    }
    return enforce_schema(
        cleaned.withColumns(missing_cols), TICKET_ML_SCORES, "the score table"
    )


def _decision_columns() -> dict[str, Column]:
    probability = col("escalation_probability")
    return {
        "escalation_prediction": rules.escalation_prediction(probability),
        "escalation_risk_tier": rules.risk_tier(probability),
    }


def score_coverage(score_mart: DataFrame, fct_tickets: DataFrame) -> DataFrame:
    """Count tickets, scores and unmatched rows on each side, by ticket creation month."""
    score_counts = score_mart.groupBy("ticket_id").agg(
        count("*").alias("scores"),
        count_if("category_correct").alias("correct_categories"),
        count_if("is_high_value_at_risk").alias("high_value_at_risk"),
    )
    month = format_year_month(to_utc_date("created_at")).alias("month")
    ticket_months = fct_tickets.select("ticket_id", month, lit(1).alias("tickets"))
    return (
        ticket_months.join(score_counts, "ticket_id", "full")
        .groupBy("month")
        .agg(
            count("tickets").alias("tickets"),
            count_if(isnull("scores")).alias("unscored_tickets"),
            F.sum("scores").alias("scores"),
            F.sum(when(isnull("tickets"), col("scores"))).alias("unknown_tickets"),
            F.sum("correct_categories").alias("correct_categories"),
            F.sum("high_value_at_risk").alias("high_value_at_risk"),
        )
        .fillna(0)
    )


def fct_ticket_scores(scores: DataFrame, fct_tickets: DataFrame) -> DataFrame:
    """Enrich scores with ticket attributes, a routing recommendation and a high-value alert."""
    ticket_attributes = fct_tickets.select(
        "ticket_id",
        "customer_id",
        "agent_id",
        col("category").alias("actual_category"),
        "priority",
        "channel",
        "status",
        col("is_escalated").alias("actual_escalated"),
        "sla_breached",
        "sla_performance",
        "csat_score",
        "customer_plan",
        "customer_mrr",
        "agent_level",
        "assigned_team",
        "created_at",
    )
    predicted = col("predicted_category")
    at_risk = col("escalation_risk_tier").isin(*domain.ALERT_TIERS)
    high_value = col("customer_mrr") > domain.HIGH_VALUE_MRR
    return scores.join(ticket_attributes, "ticket_id", "left").withColumns(
        {
            "category_correct": predicted == col("actual_category"),
            "is_high_value_at_risk": coalesce(at_risk & high_value, lit(False)),
            "recommended_team": rules.recommended_team(predicted),
        }
    )


def risk_tier_counts(scores: DataFrame) -> DataFrame:
    """Count the scored tickets in each risk tier."""
    tiers = scores.groupBy("escalation_risk_tier").agg(count("*").alias("tickets"))
    return tiers.orderBy("escalation_risk_tier")


def risk_tier_calibration(outcomes: DataFrame) -> DataFrame:
    """Compare predicted and actual escalation rates per risk tier, from ``with_outcomes``.

    A model tuned for recall overestimates probabilities, so this reports each tier's observed rate.
    """
    return (
        outcomes.filter(col("is_escalated").isNotNull())
        .groupBy("escalation_risk_tier")
        .agg(
            count("*").alias("tickets"),
            count_if("is_escalated").alias("escalated"),
            round_half_up(avg("escalation_probability") * 100, 1).alias(
                "predicted_rate"
            ),
            flag_rate("is_escalated").alias("escalation_rate"),
        )
    )


def high_value_at_risk_queue(
    scores: DataFrame, tickets: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rank unresolved, at-risk tickets of high-value customers within each recommended team."""
    at_risk_scores = scores.filter(
        col("escalation_risk_tier").isin(*domain.ALERT_TIERS)
    )
    accounts = customers.select("customer_id", col("mrr").alias("customer_mrr"))
    high_value_accounts = accounts.filter(col("customer_mrr") > domain.HIGH_VALUE_MRR)
    unresolved = tickets.filter(~rules.is_resolved(col("status")))
    queue = skew_safe_join(
        unresolved.join(at_risk_scores, "ticket_id"),
        high_value_accounts,
        "customer_id",
        spread_by="ticket_id",
        how="inner",
        keys_from=unresolved,
    ).select(
        "ticket_id",
        "customer_id",
        "customer_mrr",
        "escalation_probability",
        "escalation_risk_tier",
        rules.recommended_team(col("predicted_category")).alias("recommended_team"),
    )
    queue_order = [
        desc("escalation_probability"),
        desc("customer_mrr"),
        asc("ticket_id"),
    ]
    return with_row_number(queue, ["recommended_team"], queue_order, "queue_position")


def routing_recommendation_audit(
    scores: DataFrame, tickets: DataFrame, agents: DataFrame
) -> DataFrame:
    """Aggregate ticket outcomes by recommended team and the handling agent's current team."""
    team = rules.recommended_team(col("predicted_category")).alias("recommended_team")
    per_agent = (
        scores.join(tickets, "ticket_id")
        .groupBy("agent_id", team)
        .agg(
            count("*").alias("tickets"),
            count_if(col("predicted_category") == col("category")).alias("correct"),
            count_if("sla_breached").alias("breached"),
            count_if("is_escalated").alias("escalated"),
        )
    )
    return (
        per_agent.join(broadcast_if_small(agents), "agent_id", "left")
        .groupBy("recommended_team", "assigned_team")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("correct").alias("category_correct"),
            rounded_percent(F.sum("breached"), F.sum("tickets")).alias("breach_rate"),
            rounded_percent(F.sum("escalated"), F.sum("tickets")).alias(
                "escalation_rate"
            ),
        )
    )


def routing_confidence_tradeoff(outcomes: DataFrame) -> DataFrame:
    """Compute routing coverage and accuracy by confidence threshold, from ``with_outcomes``.

    For each threshold from 0 to 0.9, report how many tickets would be routed automatically and the
    percentage of those that would reach the correct queue for their actual category.
    """
    predicted, expected = (
        rules.recommended_team(col(c)) for c in ("predicted_category", "category")
    )
    complete = outcomes.dropna(
        subset=["predicted_category", "category", "category_confidence"]
    )
    evaluated = complete.select(
        "category_confidence", (predicted == expected).alias("is_right")
    )

    def count_at_threshold(threshold: float) -> Column:
        is_routed = col("category_confidence") >= threshold
        return struct(
            lit(threshold).alias("min_confidence"),
            count_if(is_routed).alias("routed"),
            count_if(is_routed & col("is_right")).alias("right"),
        )

    threshold_counts = array([count_at_threshold(i / 10) for i in range(10)])
    return (
        evaluated.agg(count("*").alias("tickets"), threshold_counts.alias("levels"))
        .select("tickets", inline("levels"))
        .select(
            "min_confidence",
            "routed",
            rounded_percent("routed", "tickets").alias("routed_pct"),
            rounded_percent("right", "routed").alias("right_queue_pct"),
        )
    )


def with_outcomes(scores: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add the actual category and escalation flag to scores, dropping those with no ticket."""
    return scores.join(
        tickets.select("ticket_id", "category", "is_escalated"), "ticket_id"
    )
