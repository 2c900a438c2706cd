"""Merge change feeds into the live tables incrementally, avoiding a full reload.

Each step publishes one table and is idempotent, so an interrupted job can be safely retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    equal_null,
    explode,
    expr,
    isnull,
    lit,
    weekday,
    when,
)

from desklens.functions.casts import date_sql
from desklens.functions.dates import format_year_month, to_utc_date
from desklens.operators import marts, team_history, ticket_changes
from desklens.operators.bounded import collect_bounded
from desklens.operators.joins import broadcast_if_small
from desklens.operators.staging import stage_table
from desklens.sources.scratch import materialize
from desklens.sources.warehouse import Warehouse

TICKETS = "tickets"
AGENT_WEEKS = "agent_performance"
TEAM_HISTORY = "agent_team_history"
TOUCHED_WEEKS = "touched_agent_weeks"
REJECTED_CHANGES = "rejected_team_changes"

_PARTITION_COLUMN = "created_month"
# Metadata keys: tickets record their latest load and merge versions; KPIs, the last ones processed.
_LOAD, _MERGE = "load", "merge"


def initialize_live_tickets(tickets: DataFrame, warehouse: Warehouse) -> None:
    """Create or overwrite the live ticket table from a staged full export."""
    table = warehouse.table("live", TICKETS)
    versions = _with_month(ticket_changes.snapshot_to_versions(tickets))
    metadata = dict.fromkeys([_LOAD, _MERGE], table.folder.next_number())
    table.replace(versions, ["ticket_id"], [_PARTITION_COLUMN], metadata)


def merge_ticket_updates(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge staged inserts, updates and deletes, and return the non-deleted tickets.

    Only versions newer than the existing ones are written; no files are rewritten. If the weekly
    KPI table exists, the affected weeks are recorded first, so an interruption cannot lose any.
    """
    table = warehouse.table("live", TICKETS)
    existing = table.read()
    merge_version = table.folder.next_number()
    latest_updates = ticket_changes.get_latest_versions(updates)
    changes = _with_month(
        ticket_changes.filter_newer_versions(latest_updates, existing)
    )
    if warehouse.table("live", AGENT_WEEKS).exists():
        changes = materialize(changes)
        affected = _find_affected_weeks(changes, existing).withColumn(
            _MERGE, lit(merge_version)
        )
        warehouse.table("live", TOUCHED_WEEKS).append(affected)
    table.upsert(changes, ["ticket_id"], notes={_MERGE: merge_version})
    return ticket_changes.drop_deleted_tickets(table.read())


def refresh_agent_performance(agents: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the weekly KPIs from the live tickets and return the full table.

    Recomputes the weeks affected by all merges since the last refresh. A full rebuild happens
    only on the first run and after the tickets are reloaded.
    """
    tickets = warehouse.table("live", TICKETS)
    kpis = warehouse.table("live", AGENT_WEEKS)
    ticket_meta = tickets.state().notes
    kpi_meta = kpis.state().notes if kpis.exists() else {}
    key_cols = ["agent_id", "ticket_week"]

    if kpi_meta.get(_LOAD) != ticket_meta[_LOAD]:
        kpis.replace(_agent_weeks(tickets.read(), agents), key_cols, notes=ticket_meta)
    elif kpi_meta != ticket_meta:
        affected = warehouse.read("live", TOUCHED_WEEKS).filter(
            col(_MERGE) > kpi_meta[_MERGE]
        )
        df = _recompute_weekly_kpis(
            affected.drop(_MERGE).distinct(), tickets.read(), agents
        )
        kpis.upsert(
            df, key_cols, remove_if=col("tickets_resolved").isNull(), notes=ticket_meta
        )
    return kpis.read()


def initialize_live_team_history(history: DataFrame, warehouse: Warehouse) -> None:
    """Create or overwrite the live team history from a staged full export."""
    warehouse.publish("live", TEAM_HISTORY, team_history.to_mergeable_history(history))


def merge_team_changes(changes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge raw team changes into the live history and return it.

    Changes with a missing or unparseable effective date are quarantined.
    """
    rejected = changes.filter(expr(date_sql("effective_from")).isNull()).distinct()
    reason = when(isnull("effective_from"), "missing_date").otherwise("unreadable_date")
    quarantine = warehouse.table("quality", REJECTED_CHANGES)
    quarantine.upsert(rejected.withColumn("reason", reason), ["change_id"])

    existing = warehouse.read("live", TEAM_HISTORY)
    merged = team_history.merge_changes(existing, stage_table("team_changes", changes))
    return warehouse.publish("live", TEAM_HISTORY, merged)


def _find_affected_weeks(new_versions: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the agent weeks affected by old or new ticket versions, and the months they span."""
    old_versions = existing.join(broadcast_if_small(new_versions), "ticket_id", "semi")
    resolved = marts.ticket_facts(old_versions.unionByName(new_versions)).filter(
        "is_resolved"
    )
    week_start = date_sub("ticket_date", weekday("ticket_date"))
    months = array(
        format_year_month(week_start), format_year_month(date_add(week_start, 6))
    )
    return resolved.select("agent_id", "ticket_week", months.alias("months")).distinct()


def _recompute_weekly_kpis(
    affected: DataFrame, tickets: DataFrame, agents: DataFrame
) -> DataFrame:
    """Recompute KPIs for the affected agent weeks, scanning only their month partitions.

    Agent weeks that are now empty get null KPIs.
    """
    month_rows = collect_bounded(
        affected.select(explode("months")).distinct(), "changed months"
    )
    months = {month for (month,) in month_rows}
    month_filter = col(_PARTITION_COLUMN).isin(months - {None}) | (
        isnull(_PARTITION_COLUMN) & lit(None in months)
    )

    keys = affected.select(
        col("agent_id").alias("agent"), col("ticket_week").alias("week")
    )
    join_condition = [
        equal_null("agent_id", "agent"),
        equal_null("ticket_week", "week"),
    ]
    facts = marts.ticket_facts(tickets.filter(month_filter)).join(
        keys, join_condition, "semi"
    )
    return keys.join(_agent_weeks(facts, agents), join_condition, "left").withColumns(
        {"agent_id": col("agent"), "ticket_week": col("week")}
    )


def _agent_weeks(versions: DataFrame, agents: DataFrame) -> DataFrame:
    facts = marts.ticket_facts(ticket_changes.drop_deleted_tickets(versions))
    return marts.fct_agent_performance(facts, agents)


def _with_month(versions: DataFrame) -> DataFrame:
    return versions.withColumn(
        _PARTITION_COLUMN, format_year_month(to_utc_date("created_at"))
    )
