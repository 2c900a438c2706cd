"""Data quality audits that list violations in the raw tables so they can be fixed at the source.

``raw_tables`` maps table names to the tables as landed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    every,
    expr,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from desklens.operators import checks
from desklens.operators.groups import filter_without_pushdown, union_all
from desklens.operators.staging import TIME_CASTS
from desklens.operators.ticket_changes import derived_sla_fields
from desklens.sources.schemas import id_column

# Child table -> {foreign key column: parent table}.
FOREIGN_KEYS = {
    "agent_team_history": {"agent_id": "agents"},
    "tickets": {"agent_id": "agents", "customer_id": "customers"},
    "ticket_comments": {"ticket_id": "tickets"},
    "model_scores": {"ticket_id": "tickets"},
}

# Stored hours have two decimal places, so they may be off by 0.01.
_HOURS_TOLERANCE = 0.015


def find_null_key_rows(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows that fail a not-null check, reported once per failing column."""

    def audit_table(table: str) -> DataFrame:
        not_null_checks = checks.get_checks([table], checks.NOT_NULL)
        return _failing_cells(
            table, raw_tables[table], {c.column: c.fault() for c in not_null_checks}
        )

    return _count_occurrences(union_all(map(audit_table, raw_tables)).drop("raw_value"))


def find_unparseable_timestamps(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exactly the date and timestamp strings that the staging models cast to null."""

    def audit_table(table: str) -> DataFrame:
        parse_failures = {
            column: col(column).isNotNull() & expr(cast(column)).isNull()
            for column, cast in TIME_CASTS[table].items()
        }
        return _failing_cells(table, raw_tables[table], parse_failures)

    return _count_occurrences(union_all(map(audit_table, raw_tables)))


def find_duplicate_keys(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return key values that appear in more than one row."""
    duplicates_df = checks.find_failing_values(
        raw_tables, checks.get_checks(raw_tables, checks.UNIQUE)
    )
    return duplicates_df.drop("check_type").withColumnRenamed("value", "key_value")


def find_unaccepted_values(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return values that fail an accepted-values check, with their counts."""
    accepted_values_checks = checks.get_checks(models, checks.ACCEPTED_VALUES)
    return checks.find_failing_values(models, accepted_values_checks).drop("check_type")


def find_orphan_references(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign key values with no matching row in the parent table.

    IDs are counted before the join, so a hot key such as a catch-all ticket joins as a single row.
    """

    def select_references(table: str, column: str) -> DataFrame:
        non_null_df = raw_tables[table].filter(col(column).isNotNull())
        return non_null_df.select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("missing_id"),
        )

    refs_by_parent: dict[str, list[DataFrame]] = {}
    for table, foreign_keys in FOREIGN_KEYS.items():
        for column, parent in foreign_keys.items():
            refs_by_parent.setdefault(parent, []).append(
                select_references(table, column)
            )

    def find_orphans(parent: str) -> DataFrame:
        keys_match = col("missing_id") == col(id_column(parent))
        return _count_occurrences(union_all(refs_by_parent[parent])).join(
            raw_tables[parent], keys_match, "anti"
        )

    return union_all(map(find_orphans, refs_by_parent))


def check_team_history_integrity(
    agents_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Check that each staged agent has exactly one current period and a contiguous history.

    Periods are ordered by start, then end, and each is compared with the next. Among periods with
    the same start date, all but the longest have that date as their next start, so their gaps and
    overlaps can be counted in an aggregation. The window then processes one row per agent and
    start date, however many history rows the agent has.
    """
    start = col("effective_from")
    end = col("effective_to")
    daily_df = history_df.groupBy("agent_id", start).agg(
        count("*").alias("periods"),
        count_if("is_current").alias("current_rows"),
        count_if(_has_gap(end, start)).alias("backward"),
        count_if(_overlaps(end, start)).alias("forward"),
        when(every(end.isNotNull()), F.max(end)).alias("last_end"),
    )
    last_end = col("last_end")
    next_start = lead(start).over(
        Window.partitionBy("agent_id").orderBy(start.asc_nulls_last())
    )

    def count_violations(
        same_day_count_col: str, predicate: Callable[[Column, Column], Column]
    ) -> Column:
        def flag_longest_period(following_start: Column) -> Column:
            return predicate(last_end, following_start).eqNullSafe(True).cast("int")

        return (
            col(same_day_count_col)
            - flag_longest_period(start)
            + flag_longest_period(next_start)
        )

    counts = {
        "periods": col("periods"),
        "current_rows": col("current_rows"),
        "undated_rows": when(start.isNull(), col("periods")),
        "gap_count": count_violations("backward", _has_gap),
        "overlap_count": count_violations("forward", _overlaps),
    }
    totals_df = (
        daily_df.withColumns(counts)
        .groupBy("agent_id")
        .agg(*(F.sum(c).alias(c) for c in counts))
    )
    violation_count = col("undated_rows") + col("gap_count") + col("overlap_count")
    return (
        agents_df.select("agent_id")
        .join(totals_df, "agent_id", "left")
        .fillna(0)
        .withColumn("is_valid", (col("current_rows") == 1) & (violation_count == 0))
    )


def audit_sla_fields(tickets_df: DataFrame) -> DataFrame:
    """Return raw tickets whose stored SLA fields disagree with their priority and timestamps."""
    timestamps = {
        column: expr(cast(column)) for column, cast in TIME_CASTS["tickets"].items()
    }
    derived = derived_sla_fields()
    expected = {
        "expected_target_hours": derived["sla_target_hours"],
        "expected_response_hours": derived["first_response_hours"],
        "expected_resolution_hours": derived["resolution_hours"],
        "expected_breached": derived["sla_breached"],
    }
    flags = {
        "target_differs": ~equal_null("sla_target_hours", "expected_target_hours"),
        "response_differs": _hours_differ(
            "first_response_hours", "expected_response_hours"
        ),
        "resolution_differs": _hours_differ(
            "resolution_hours", "expected_resolution_hours"
        ),
        "breach_differs": ~equal_null("sla_breached", "expected_breached"),
    }
    flagged_df = (
        tickets_df.withColumns(timestamps).withColumns(expected).withColumns(flags)
    )
    return filter_without_pushdown(
        flagged_df.select("ticket_id", *expected, *flags), greatest(*flags)
    )


def _failing_cells(
    table: str, df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    cells = [
        struct(
            when(condition, column).alias("column_name"), col(column).alias("raw_value")
        )
        for column, condition in failure_conditions.items()
    ]
    return (
        df.filter(reduce(or_, failure_conditions.values()))
        .select(col(id_column(table)).alias("row_id"), inline(array(cells)))
        .filter(col("column_name").isNotNull())
        .select(lit(table).alias("table_name"), "column_name", "row_id", "raw_value")
    )


def _count_occurrences(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).agg(count("*").alias("occurrences"))


def _has_gap(end: Column, next_start: Column) -> Column:
    return end < next_start


def _overlaps(end: Column, next_start: Column) -> Column:
    return next_start.isNotNull() & (end.isNull() | (end > next_start))


def _hours_differ(stored_col: str, expected_col: str) -> Column:
    exceeds_tolerance = F.abs(col(stored_col) - col(expected_col)) > _HOURS_TOLERANCE
    return coalesce(exceeds_tolerance, isnull(stored_col) != isnull(expected_col))
