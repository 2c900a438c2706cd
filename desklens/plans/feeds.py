"""Propagate the ticket and team change feeds to the support marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, isnull, lit, struct, when

from desklens.functions.numeric import TOLERANCE
from desklens.operators.groups import union_all
from desklens.operators.staging import stage_table
from desklens.plans import merges
from desklens.plans.build import publish_support_marts
from desklens.plans.quality import save_check_results, run_checks
from desklens.sources.landing import Landing
from desklens.sources.warehouse import Warehouse

MART_CHANGES = "mart_changes"

_MART_KEYS = {
    "dim_agents": "agent_key",
    "fct_tickets": "ticket_id",
    "fct_agent_performance": "performance_key",
    "fct_customer_health": "customer_id",
}


def apply_feeds(feeds: Landing, warehouse: Warehouse, as_of: date) -> DataFrame:
    """Merge both change feeds into a populated warehouse, then rebuild and check its four marts.

    A team change affects all of the agent's historical tickets, so the marts are fully rebuilt.
    Publishes and returns a row-level diff against the marts as of the start of this run. Every
    step is idempotent, so an interrupted run can be safely retried.
    """
    before = {name: warehouse.read("marts", name) for name in _MART_KEYS}
    updates = feeds.read("ticket_updates")
    team_changes = feeds.read("team_changes")

    def stage_raw(table: str) -> DataFrame:
        return stage_table(table, warehouse.read("raw", table))

    if not warehouse.table("live", merges.TICKETS).exists():
        merges.initialize_live_tickets(stage_raw("tickets"), warehouse)
    if not warehouse.table("live", merges.TEAM_HISTORY).exists():
        merges.initialize_live_team_history(stage_raw("agent_team_history"), warehouse)
    tickets = merges.merge_ticket_updates(
        stage_table("ticket_updates", updates), warehouse
    )
    history = merges.merge_team_changes(team_changes, warehouse)

    staged = {
        "stg_agents": stage_raw("agents"),
        "stg_customers": stage_raw("customers"),
        "stg_tickets": tickets.drop("updated_at"),
        "stg_agent_team_history": history.withColumnRenamed("source_id", "history_id"),
    }
    ticket_versions = warehouse.table("live", merges.TICKETS).unmerged()
    publish_support_marts(staged, warehouse, as_of, ticket_keys=ticket_versions)
    after = {name: warehouse.read("marts", name) for name in _MART_KEYS}
    save_check_results(run_checks(after), warehouse)
    changes = union_all(
        diff_rows(before[name], after[name], key).select(lit(name).alias("mart"), "*")
        for name, key in _MART_KEYS.items()
    )
    return warehouse.publish("reports", MART_CHANGES, changes)


def diff_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return ``row_key``, ``change_type`` and sorted ``changed_columns`` for each changed row."""

    def name_if_changed(name: str, data_type: str) -> Column:
        old, new = col("old")[name], col("new")[name]
        is_equal = old.eqNullSafe(new)
        if data_type == "double":
            is_equal |= (F.abs(old - new) <= TOLERANCE).eqNullSafe(True)
        return when(~is_equal, name)

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(col(key).alias("row_key"), struct("*").alias(alias))

    changed_cols = array_compact(
        array(*(name_if_changed(*c) for c in sorted(after.dtypes)))
    )
    change = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        to_keyed_struct(before, "old")
        .join(to_keyed_struct(after, "new"), "row_key", "full")
        .select(
            "row_key",
            change.alias("change_type"),
            when(change == "update", changed_cols)
            .otherwise(array())
            .alias("changed_columns"),
        )
        .filter("change_type != 'update' OR size(changed_columns) > 0")
    )
