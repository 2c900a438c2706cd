"""Help-desk business rules shared by the batch, incremental and streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    lit,
    md5,
    try_element_at,
    when,
)

from desklens import domain
from desklens.functions.numeric import is_below


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 of the hyphen-joined string columns, replacing nulls with ``_null_``."""
    return md5(concat_ws("-", *(coalesce(column, lit("_null_")) for column in columns)))


def is_resolved(status: Column) -> Column:
    """Check whether a ticket has a resolved status; never null."""
    return status.isNotNull() & status.isin(*domain.RESOLVED_STATUSES)


def sla_target_hours(priority: Column) -> Column:
    """Return the first-response SLA target in hours, or null for an unknown priority."""
    return _lookup(domain.SLA_TARGET_HOURS, priority).cast("bigint")


def sla_performance(
    breached: Column, response_hours: Column, target_hours: Column
) -> Column:
    """Return a ticket's SLA bucket, defaulting to ``severely_breached`` if undetermined."""
    return (
        when(~breached, "within_sla")
        .when(
            response_hours <= target_hours * domain.SLIGHT_BREACH_FACTOR,
            "slightly_breached",
        )
        .otherwise("severely_breached")
    )


def health_tier(escalations: Column, mean_csat: Column) -> Column:
    """Derive a customer's health tier from escalations and CSAT. Null metrics are ignored."""
    at_risk = (escalations > domain.AT_RISK_ESCALATIONS) | is_below(
        mean_csat, domain.AT_RISK_CSAT
    )
    escalated = escalations > domain.ATTENTION_ESCALATIONS
    return (
        when(at_risk, "at_risk")
        .when(escalated | is_below(mean_csat, domain.ATTENTION_CSAT), "needs_attention")
        .otherwise("healthy")
    )


def escalation_prediction(probability: Column) -> Column:
    """Return 1 above the escalation threshold, 0 at or below it, and null for null input."""
    return (probability > domain.ESCALATION_THRESHOLD).cast("bigint")


def risk_tier(probability: Column) -> Column:
    """Map an escalation probability to a risk tier, with inclusive upper bounds; never null."""
    tier = when(probability <= 0, domain.NO_RISK_TIER)
    for name, upper_bound in domain.RISK_TIER_EDGES.items():
        tier = tier.when(probability <= upper_bound, name)
    return tier.otherwise(domain.NO_RISK_TIER)


def recommended_team(predicted_category: Column) -> Column:
    """Return the queue that a predicted category is routed to; never null."""
    route = _lookup(domain.CATEGORY_ROUTES, predicted_category)
    return coalesce(route, lit(domain.DEFAULT_ROUTE))


def _lookup(mapping: Mapping[str, object], key: Column) -> Column:
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_col, key)
