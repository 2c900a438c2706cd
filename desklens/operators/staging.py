"""Staging models: cast and rename landed columns without filtering or repairing rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from desklens.functions.casts import date_sql, instant_sql, number_sql, whole_number_sql
from desklens.sources.schemas import LANDING_SCHEMAS

Cast = Callable[[str], str]

_TICKET_TIMES = dict.fromkeys(
    ("created_at", "first_response_at", "resolved_at"), instant_sql
)

# Casts for string columns that hold dates or timestamps, by table.
TIME_CASTS: dict[str, dict[str, Cast]] = {
    "agents": {"hire_date": date_sql, "created_at": instant_sql},
    "agent_team_history": {"effective_from": date_sql, "effective_to": date_sql},
    "customers": {"created_at": instant_sql},
    "tickets": _TICKET_TIMES,
    "ticket_comments": {"created_at": instant_sql},
    "ticket_updates": _TICKET_TIMES,
    "team_changes": {"effective_from": date_sql},
}

_NUMBER_CASTS: dict[str, Cast] = {
    "mrr": number_sql,
    "first_response_hours": number_sql,
    "resolution_hours": number_sql,
    "sla_target_hours": whole_number_sql,
    "csat_score": number_sql,
}

_RENAMES = {"level": "agent_level"}


def stage_table(table: str, raw: DataFrame) -> DataFrame:
    """Apply a landed table's staging model to a batch or streaming DataFrame."""
    return raw.selectExpr(*_select_list(table))


def staging_query(table: str, raw_table_name: str) -> str:
    """Return the staging model as SQL over a catalog table, for publishing as a view."""
    return f"SELECT {', '.join(_select_list(table))} FROM {raw_table_name}"


def staging_name(table: str) -> str:
    """Return the staging model name for a landed table."""
    return f"stg_{table}"


def _select_list(table: str) -> list[str]:
    casts = {**_NUMBER_CASTS, **TIME_CASTS[table]}
    columns = LANDING_SCHEMAS[table].names
    if table == "customers":
        columns = [
            *(column for column in columns if column != "created_at"),
            "created_at",
        ]
    return [
        f"{casts[column](column) if column in casts else column} AS {_RENAMES.get(column, column)}"
        for column in columns
    ]
