"""Process the ticket change feed and derive SLA fields from priority and timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct

from desklens.functions import rules
from desklens.functions.dates import hours_between
from desklens.functions.numeric import round_half_up
from desklens.operators.groups import last_per_key
from desklens.sources.schemas import LANDING_SCHEMAS

# Sort key that orders a ticket's versions from oldest to newest.
VERSION_ORDER = ("updated_at", "update_id")

# The update columns required by ``ticket_states``.
STATE_INPUT_COLUMNS = (
    "ticket_id",
    *VERSION_ORDER,
    "op",
    "status",
    "priority",
    "agent_id",
    "is_escalated",
)


def derived_sla_fields() -> dict[str, Column]:
    """Return SLA target, duration and breach expressions for staged tickets or updates, by name."""
    target = rules.sla_target_hours(col("priority"))
    response_hours = hours_between("created_at", "first_response_at")
    return {
        "sla_target_hours": target,
        "first_response_hours": round_half_up(response_hours, 2),
        "resolution_hours": round_half_up(
            hours_between("created_at", "resolved_at"), 2
        ),
        "sla_breached": response_hours > target,
    }


def ticket_durations(tickets: DataFrame) -> DataFrame:
    """Derive each staged ticket's SLA fields from its priority and timestamps."""
    fields = (value.alias(name) for name, value in derived_sla_fields().items())
    return tickets.select("ticket_id", *fields)


def snapshot_to_versions(tickets: DataFrame) -> DataFrame:
    """Convert staged tickets to baseline versions that sort before any update."""
    return tickets.withColumns(
        {
            "updated_at": lit(None).cast("timestamp_ltz"),
            "update_id": lit(None).cast("bigint"),
            "is_deleted": lit(False),
        }
    )


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each ticket in the staged updates, with derived SLA fields.

    Deletes are kept as tombstones so that an older, late-arriving update cannot restore the ticket.
    """
    return (
        last_per_key(updates, ["ticket_id"], VERSION_ORDER)
        .withColumns(derived_sla_fields())
        .select(
            *LANDING_SCHEMAS["tickets"].names,
            *VERSION_ORDER,
            _is_delete().alias("is_deleted"),
        )
    )


def filter_newer_versions(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the versions that are newer than the stored version or belong to a new ticket."""
    # Parquet null count statistics let this filter skip stored tickets that were never updated.
    stored_versions = stored.filter(col("update_id").isNotNull()).select(
        col("ticket_id").alias("stored_id"),
        struct(*VERSION_ORDER).alias("stored_version"),
    )
    is_stale = [
        col("ticket_id") == col("stored_id"),
        struct(*VERSION_ORDER) <= col("stored_version"),
    ]
    return versions.join(stored_versions, is_stale, "anti")


def drop_deleted_tickets(versions: DataFrame) -> DataFrame:
    """Drop tombstones and return the staged ticket columns plus ``updated_at``."""
    return versions.filter(~col("is_deleted")).select(
        *LANDING_SCHEMAS["tickets"].names, "updated_at"
    )


def ticket_states(updates: DataFrame) -> DataFrame:
    """Compute the current state of each changed ticket. Expects deduplicated staged updates."""
    return merge_ticket_states(
        updates.withColumns(
            {
                "last_update_id": col("update_id"),
                "is_deleted": _is_delete(),
                "versions": lit(1),
                "ever_escalated": col("is_escalated").eqNullSafe(True),
            }
        )
    )


def merge_ticket_states(states: DataFrame) -> DataFrame:
    """Merge partial states, built from disjoint sets of updates, into one state per ticket."""
    latest_cols = (
        "last_update_id",
        "updated_at",
        "is_deleted",
        "status",
        "priority",
        "agent_id",
    )
    return (
        states.groupBy("ticket_id")
        .agg(
            max_by(struct(*latest_cols), struct("updated_at", "last_update_id")).alias(
                "newest"
            ),
            F.sum("versions").alias("versions"),
            bool_or("ever_escalated").alias("ever_escalated"),
        )
        .select("ticket_id", "newest.*", "versions", "ever_escalated")
    )


def _is_delete() -> Column:
    return col("op").eqNullSafe("delete")
