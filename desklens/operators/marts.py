"""The support marts, built from the staging models.

The agent and customer dimensions grow with the business, and tickets can be heavily skewed on
either key. Ticket-level joins therefore use ``skew_safe_join``, and summary marts aggregate
before joining.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    month,
    size,
    struct,
    try_divide,
    when,
    year,
)

from desklens import domain
from desklens.functions import rules
from desklens.functions.dates import (
    calendar_months_between,
    to_utc_date,
    format_year_week,
)
from desklens.functions.numeric import rounded_percent, round_half_up
from desklens.operators.groups import last_per_key
from desklens.operators.joins import broadcast_if_small, skew_safe_join

AGENT_ATTRIBUTE_COLUMNS = (
    "agent_first_name",
    "agent_last_name",
    "agent_level",
    "assigned_team",
)


def dim_agents(agents: DataFrame, history: DataFrame, as_of: date) -> DataFrame:
    """Build the SCD Type 2 agent dimension, with one row per agent and team assignment period.

    Open periods are measured up to ``as_of``. Data quality issues in the history are preserved.
    """
    period_end = coalesce("effective_to", lit(as_of))
    periods = skew_safe_join(
        history, agents.drop("team"), "agent_id", spread_by="history_id", how="inner"
    )
    return periods.select(
        rules.surrogate_key("history_id").alias("agent_key"),
        "agent_id",
        "first_name",
        "last_name",
        "email",
        "agent_level",
        "hire_date",
        "is_active",
        col("team").alias("assigned_team"),
        "effective_from",
        "effective_to",
        "is_current",
        datediff(period_end, "effective_from").cast("bigint").alias("days_in_role"),
        datediff("effective_from", "hire_date")
        .cast("bigint")
        .alias("tenure_days_at_assignment"),
    )


def current_agents(agents: DataFrame, history: DataFrame) -> DataFrame:
    """Return the name, level and team of each agent that has a current period.

    Multiple current periods are deduplicated by latest start date, then highest ``history_id``, so
    that bad history data cannot cause fan-out in ticket joins.
    """
    periods = history.filter("is_current").select(
        "agent_id", "team", "effective_from", "history_id"
    )
    current = last_per_key(periods, ["agent_id"], ["effective_from", "history_id"])
    return current.join(agents.drop("team"), "agent_id").select(
        "agent_id",
        col("first_name").alias("agent_first_name"),
        col("last_name").alias("agent_last_name"),
        "agent_level",
        col("team").alias("assigned_team"),
    )


def ticket_facts(tickets: DataFrame) -> DataFrame:
    """Add calendar and SLA columns to staged tickets, giving ``fct_tickets`` without its joins.

    The analyses need only these columns, so they can run on either landed files or the stored mart.
    """
    hours = col("first_response_hours")
    target = col("sla_target_hours")
    return tickets.withColumn("ticket_date", to_utc_date("created_at")).withColumns(
        {
            "ticket_year": year("ticket_date").cast("bigint"),
            "ticket_month": month("ticket_date").cast("bigint"),
            "ticket_week": format_year_week("ticket_date"),
            "is_resolved": rules.is_resolved(col("status")),
            "sla_performance": rules.sla_performance(
                col("sla_breached"), hours, target
            ),
            "sla_usage_pct": rounded_percent(hours, target),
        }
    )


def fct_tickets(
    tickets: DataFrame,
    agents: DataFrame,
    customers: DataFrame,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Build one row per staged ticket, enriched from ``current_agents`` and customers.

    Hot agent and customer keys are detected in ``keys_from``, which defaults to ``tickets``.
    """
    keys = tickets if keys_from is None else keys_from
    accounts = customers.select(
        "customer_id",
        "company_name",
        col("plan").alias("customer_plan"),
        col("country").alias("customer_country"),
        col("mrr").alias("customer_mrr"),
    )
    # The customer join is the one that shuffles, so run it first while the rows are still narrow.
    enriched = skew_safe_join(
        tickets, accounts, "customer_id", spread_by="ticket_id", keys_from=keys
    )
    joined = skew_safe_join(
        enriched, agents, "agent_id", spread_by="ticket_id", keys_from=keys
    )
    columns = dict.fromkeys([*tickets.columns, *agents.columns, *accounts.columns])
    return ticket_facts(joined.select(*columns))


def fct_agent_performance(facts: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute resolved-ticket KPIs by agent and creation week; ``agents`` is ``current_agents``."""
    weekly_stats = (
        facts.filter(col("status").isin(*domain.RESOLVED_STATUSES))
        .groupBy("agent_id", "ticket_week")
        .agg(
            count("*").alias("tickets_resolved"),
            avg("first_response_hours").alias("avg_first_response_hours"),
            avg("resolution_hours").alias("avg_resolution_hours"),
            avg("csat_score").alias("avg_csat_score"),
            count_if("sla_breached").alias("sla_breaches"),
            count_if("is_escalated").alias("escalations"),
        )
    )
    return weekly_stats.join(broadcast_if_small(agents), "agent_id", "left").select(
        rules.surrogate_key("agent_id", "ticket_week").alias("performance_key"),
        "agent_id",
        *AGENT_ATTRIBUTE_COLUMNS,
        *weekly_stats.columns[1:],
        rounded_percent("sla_breaches", "tickets_resolved").alias("sla_breach_rate"),
        rounded_percent("escalations", "tickets_resolved").alias("escalation_rate"),
    )


def fct_customer_health(
    customers: DataFrame, facts: DataFrame, as_of: date, corrected: bool = False
) -> DataFrame:
    """Compute ticket counts, CSAT, contact frequency and health tier for every customer.

    The classic definition has two known bugs, kept for compatibility with existing dashboards:
    any non-null breach flag counts as a breach, and customers without tickets are rated healthy.
    ``corrected`` counts only true breaches and labels those customers ``no_contact``.
    """
    counts = {
        "total_tickets": count("*"),
        "resolved_tickets": count_if("is_resolved"),
        "escalated_tickets": count_if("is_escalated"),
        "sla_breached_tickets": (count_if if corrected else count)("sla_breached"),
        "urgent_tickets": count_if(col("priority") == "urgent"),
    }
    csat_order = when(col("csat_score").isNotNull(), struct("created_at", "ticket_id"))
    measures = {
        "avg_csat": avg("csat_score"),
        "avg_resolution_hours": avg("resolution_hours"),
        "first_ticket_at": F.min("created_at"),
        "last_ticket_at": F.max("created_at"),
        "latest_csat": max_by("csat_score", csat_order),
        # The set holds at most one entry per day and avoids the second shuffle of a distinct count.
        "days_with_tickets": size(collect_set("ticket_date")).cast("bigint"),
    }
    stats = (
        facts.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*(value.alias(name) for name, value in (counts | measures).items()))
    )

    tier = rules.health_tier(col("escalated_tickets"), col("avg_csat"))
    if corrected:
        tier = when(col("total_tickets").isNull(), "no_contact").otherwise(tier)
    months = calendar_months_between(to_utc_date("created_at"), lit(as_of))
    return customers.join(stats, "customer_id", "left").select(
        "customer_id",
        "company_name",
        "plan",
        "country",
        "mrr",
        col("created_at").alias("customer_since"),
        *(coalesce(name, lit(0)).alias(name) for name in counts),
        *measures,
        rounded_percent("escalated_tickets", "total_tickets").alias("escalation_rate"),
        rounded_percent("sla_breached_tickets", "total_tickets").alias(
            "sla_breach_rate"
        ),
        round_half_up(try_divide("total_tickets", months), 2).alias(
            "tickets_per_month"
        ),
        tier.alias("health_tier"),
    )
