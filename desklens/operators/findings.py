"""Single-row summaries shown at the top of the SLA and agent reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from desklens.functions.numeric import TOLERANCE, rounded_percent, round_half_up


def sla_findings(
    by_priority_df: DataFrame, team_rates_df: DataFrame, ttest_df: DataFrame
) -> DataFrame:
    """Summarize the overall breach rate, the worst priority and team, and the effect on CSAT."""
    standard_priorities_df = by_priority_df.filter(col("display_order").isNotNull())
    csat_effect = struct(
        round_half_up(col("mean_within"), 3).alias("within_mean_csat"),
        round_half_up(col("mean_breached"), 3).alias("breached_mean_csat"),
        "significant",
    )
    count_cols = ("total_tickets", "breached_tickets")
    sums_df = by_priority_df.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols)
    )
    totals_df = sums_df.withColumn(
        "breach_rate", rounded_percent("breached_tickets", "total_tickets")
    )
    return totals_df.withColumn("effect", ttest_df.select(csat_effect).scalar()).select(
        *totals_df.columns,
        _argmax(standard_priorities_df, "priority", "breach_rate").alias(
            "worst_priority"
        ),
        _argmax(team_rates_df, "assigned_team", "breach_rate").alias("worst_team"),
        "effect.*",
    )


def agent_findings(
    totals_df: DataFrame, levels: DataFrame, teams_df: DataFrame
) -> DataFrame:
    """Report the highest-CSAT and highest-breach teams, best level and senior-junior gaps."""
    return totals_df.agg(count("*").alias("total_agents")).withColumns(
        {
            "highest_csat_team": _argmax(teams_df, "assigned_team", "avg_csat"),
            "highest_breach_team": _argmax(
                teams_df, "assigned_team", "avg_breach_rate"
            ),
            "best_level": _argmax(levels, "agent_level", "avg_csat"),
            "csat_gap": _level_gap(levels, "avg_csat", "senior", "junior", 2),
            "breach_rate_gap_pts": _level_gap(
                levels, "avg_breach_rate", "junior", "senior", 1
            ),
        }
    )


def _argmax(df: DataFrame, label_col: str, metric: str) -> Column:
    """Return the label with the highest ``metric`` (smallest label on ties), or null if none."""
    labeled_df = df.filter(col(label_col).isNotNull())
    max_value = labeled_df.agg(F.max(metric)).scalar()
    return (
        labeled_df.filter(col(metric) >= max_value - TOLERANCE)
        .agg(F.min(label_col))
        .scalar()
    )


def _level_gap(
    levels: DataFrame, metric: str, first: str, second: str, decimals: int
) -> Column:
    def get_level_metric(level: str) -> Column:
        return F.max(when(col("agent_level") == level, col(metric)))

    return levels.agg(
        round_half_up(get_level_metric(first) - get_level_metric(second), decimals)
    ).scalar()
