"""Performance metrics by agent, level and team.

``weekly_df`` is ``fct_agent_performance``. Its rows are averaged unweighted: every agent-week
counts equally, regardless of ticket volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    floor,
    isnotnull,
    median,
    struct,
    try_divide,
    when,
)

from desklens import domain
from desklens.functions.numeric import rounded_percent, round_half_up, rounded_mean
from desklens.operators.groups import filter_without_pushdown
from desklens.operators.joins import broadcast_if_small
from desklens.operators.marts import AGENT_ATTRIBUTE_COLUMNS
from desklens.operators.ordering import top_n

_DAYS_PER_YEAR = 365


def agent_totals(weekly_df: DataFrame) -> DataFrame:
    """Aggregate resolved volume and mean weekly KPIs per agent. The result is unordered."""
    return weekly_df.groupBy("agent_id", *AGENT_ATTRIBUTE_COLUMNS).agg(
        _total_resolved(), *_avg_kpi_columns()
    )


def agent_summary(totals_df: DataFrame) -> DataFrame:
    """Sort ``agent_totals`` by average CSAT, descending."""
    return totals_df.orderBy(*_satisfaction_sort_order())


def top_agents_csat(totals_df: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` agents in ``agent_totals`` by average CSAT."""
    columns = (
        "agent_id",
        *AGENT_ATTRIBUTE_COLUMNS,
        "avg_csat",
        "avg_breach_rate",
        "total_resolved",
    )
    return top_n(totals_df.select(*columns), _satisfaction_sort_order(), n)


def agent_matrix(totals_df: DataFrame) -> DataFrame:
    """Assign each rated agent to a CSAT vs. breach rate quadrant, split at the medians.

    The exact medians stay cheap because Spark counts per distinct value and both metrics are
    rounded. ``totals_df`` is read twice and should be materialized.
    """
    metrics = ["avg_csat", "avg_breach_rate"]
    rated_df = totals_df.select(
        "agent_id", "agent_level", "total_resolved", *metrics
    ).dropna(subset=metrics)
    medians = struct(
        median("avg_csat").alias("median_csat"),
        median("avg_breach_rate").alias("median_breach_rate"),
    )
    has_high_csat = col("avg_csat") >= col("median_csat")
    has_low_breach_rate = col("avg_breach_rate") <= col("median_breach_rate")
    quadrant = (
        when(has_high_csat & has_low_breach_rate, "star")
        .when(has_high_csat, "investigate")
        .when(has_low_breach_rate, "unusual")
        .otherwise("at_risk")
    )
    return (
        rated_df.withColumn("medians", rated_df.agg(medians).scalar())
        .select(*rated_df.columns, "medians.*")
        .withColumn("quadrant", quadrant)
    )


def level_performance(weekly_df: DataFrame) -> DataFrame:
    """Aggregate headcount and mean weekly KPIs per agent level."""
    avg_weekly_tickets = rounded_mean("tickets_resolved", 1).alias("avg_weekly_tickets")
    levels_df = weekly_df.groupBy("agent_level").agg(
        _agent_count(), *_avg_kpi_columns(), avg_weekly_tickets
    )
    return levels_df.orderBy("agent_level")


def team_performance(weekly_df: DataFrame) -> DataFrame:
    """Aggregate headcount, volume and mean weekly KPIs per team, highest CSAT first."""
    return (
        weekly_df.filter(col("assigned_team").isNotNull())
        .groupBy("assigned_team")
        .agg(_agent_count(), _total_resolved(), *_avg_kpi_columns())
        .orderBy(desc("avg_csat"), "assigned_team")
    )


def weekly_team_trend(weekly_df: DataFrame) -> DataFrame:
    """Aggregate resolved volume, CSAT and breach rate per week and team."""
    return (
        weekly_df.filter(col("assigned_team").isNotNull())
        .groupBy("ticket_week", "assigned_team")
        .agg(
            F.sum("tickets_resolved").alias("tickets_resolved"),
            rounded_mean("avg_csat_score", 2).alias("avg_csat"),
            rounded_mean("sla_breach_rate", 1).alias("breach_rate"),
        )
        .orderBy("ticket_week", "assigned_team")
    )


def pivot_week_team(trend_df: DataFrame, metric: str) -> DataFrame:
    """Pivot one ``weekly_team_trend`` metric to a week-by-team table; empty cells stay null."""
    pivoted = trend_df.groupBy("ticket_week").pivot(
        "assigned_team", sorted(domain.TEAMS)
    )
    return pivoted.agg(F.max(metric))


def tenure_vs_sla(facts_df: DataFrame, agents_df: DataFrame) -> DataFrame:
    """Aggregate SLA performance by level and full years of tenure, using staged ``agents_df``.

    Tickets are pre-aggregated by agent and day to limit join skew: each agent contributes at most
    one row per calendar day.
    """
    aggregations = {
        "tickets": count("*"),
        "breached": count_if("sla_breached"),
        "hours_sum": F.sum("first_response_hours"),
        "hours_count": count("first_response_hours"),
        "csat_sum": F.sum("csat_score"),
        "csat_count": count("csat_score"),
    }
    tenure_years = floor(datediff("ticket_date", "hire_date") / _DAYS_PER_YEAR).cast(
        "int"
    )

    def pooled_mean(metric: str) -> Column:
        return round_half_up(
            try_divide(F.sum(f"{metric}_sum"), F.sum(f"{metric}_count")), 2
        )

    daily_df = (
        facts_df.groupBy("agent_id", "ticket_date")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(broadcast_if_small(agents_df), "agent_id")
        .withColumn("tenure_years", tenure_years)
    )
    return (
        filter_without_pushdown(daily_df, isnotnull("tenure_years"))
        .groupBy("agent_level", "tenure_years")
        .agg(
            _agent_count(),
            F.sum("tickets").alias("tickets"),
            rounded_percent(F.sum("breached"), F.sum("tickets")).alias("breach_rate"),
            pooled_mean("hours").alias("avg_response_hours"),
            pooled_mean("csat").alias("avg_csat"),
        )
    )


def _avg_kpi_columns() -> list[Column]:
    return [
        rounded_mean("avg_csat_score", 2).alias("avg_csat"),
        rounded_mean("sla_breach_rate", 1).alias("avg_breach_rate"),
        rounded_mean("escalation_rate", 1).alias("avg_escalation_rate"),
        rounded_mean("avg_resolution_hours", 1).alias("avg_resolution_hours"),
    ]


def _total_resolved() -> Column:
    return F.sum("tickets_resolved").alias("total_resolved")


def _agent_count() -> Column:
    return count_distinct("agent_id").alias("agent_count")


def _satisfaction_sort_order() -> list[Column]:
    return [desc_nulls_last("avg_csat"), asc_nulls_last("agent_id")]
