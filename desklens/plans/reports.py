"""Build the SLA and agent reports: one table per chart, plus a summary row of findings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from desklens.operators import agents, findings, satisfaction, sla
from desklens.parallel import run_in_parallel
from desklens.sources.scratch import materialize
from desklens.sources.warehouse import Warehouse

_SLA_COLUMNS = (
    "agent_id",
    "priority",
    "channel",
    "ticket_date",
    "first_response_hours",
    "resolution_hours",
    "sla_target_hours",
    "sla_breached",
    "sla_performance",
    "csat_score",
)


def publish_reports(warehouse: Warehouse, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite report tables in parallel and return them as read back from storage."""
    write_tasks = {
        n: partial(warehouse.publish, "reports", n, df) for n, df in tables.items()
    }
    return run_in_parallel(warehouse.spark, write_tasks)


def sla_snapshot(facts: DataFrame) -> DataFrame:
    """Materialize the columns ``sla_report`` needs, for ticket facts not yet written to storage."""
    return materialize(facts.select(*_SLA_COLUMNS))


def sla_report(
    facts: DataFrame, current_agents: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write the nine SLA tables and return the key findings.

    Pass materialized ``facts`` to keep the tables consistent with each other.
    """
    tables = publish_reports(
        warehouse,
        sla_overview=sla.sla_overview(facts),
        breach_by_priority=sla.breach_by_priority(facts),
        breach_by_team_channel=sla.breach_by_team_channel(facts, current_agents),
        sla_trend_monthly=sla.sla_trend_monthly(facts),
        csat_histogram=satisfaction.csat_histogram(facts),
        csat_by_priority_breach=satisfaction.csat_by_priority_breach(facts),
        csat_ttest=satisfaction.csat_ttest(facts),
    )
    tables |= publish_reports(
        warehouse,
        pivot_breach_team_channel=sla.pivot_breach_team_channel(
            tables["breach_by_team_channel"]
        ),
        team_mean_rates=sla.team_mean_rates(tables["breach_by_team_channel"]),
    )
    return findings.sla_findings(
        tables["breach_by_priority"], tables["team_mean_rates"], tables["csat_ttest"]
    )


def agent_report(weekly_kpis: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the eight agent tables from materialized weekly KPIs and return the key findings."""
    tables = publish_reports(
        warehouse,
        agent_summary=agents.agent_summary(agents.agent_totals(weekly_kpis)),
        level_performance=agents.level_performance(weekly_kpis),
        team_performance=agents.team_performance(weekly_kpis),
        weekly_team_trend=agents.weekly_team_trend(weekly_kpis),
    )
    totals = tables["agent_summary"]
    trend = tables["weekly_team_trend"]
    publish_reports(
        warehouse,
        top_agents_csat=agents.top_agents_csat(totals),
        agent_matrix=agents.agent_matrix(totals),
        pivot_csat_week_team=agents.pivot_week_team(trend, "avg_csat"),
        pivot_breach_week_team=agents.pivot_week_team(trend, "breach_rate"),
    )
    return findings.agent_findings(
        totals, tables["level_performance"], tables["team_performance"]
    )
