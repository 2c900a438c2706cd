"""Declarative data quality checks that are evaluated together in a single query."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from desklens import domain
from desklens.operators.bounded import create_literal_df
from desklens.operators.groups import union_all

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"

CHECK_COLUMNS = ("table_name", "column_name", "check_type")
RESULT_SCHEMA = (
    "layer string, table_name string, column_name string, check_type string, "
    "failures bigint, passed boolean"
)

# These layers have the same keys, so they share one key scan and shuffle when checked together.
_SHARED_KEY_LAYERS = {"source", "staging"}


@dataclass(frozen=True)
class Check:
    """A data quality rule for a single column. Nulls fail only ``not_null``."""

    layer: str
    table: str
    column: str
    kind: str
    accepted: tuple[str, ...] = ()

    def fault(self) -> Column:
        """Return the failure condition; for ``unique``, matching rows fail only if duplicated."""
        value = col(self.column)
        if self.kind == UNIQUE:
            return value.isNotNull()
        return value.isNull() if self.kind == NOT_NULL else ~value.isin(*self.accepted)

    def value(self) -> Column:
        """Return the checked column cast to string."""
        return col(self.column).cast("string").alias("value")


def declare(
    layer: str,
    table: str,
    primary_key: str,
    not_null_cols: Sequence[str] = (),
    **accepted: tuple[str, ...],
) -> list[Check]:
    """Build a table's checks: unique non-null key, other non-null columns and accepted values."""
    return [
        Check(layer, table, primary_key, UNIQUE),
        *(
            Check(layer, table, column, NOT_NULL)
            for column in (primary_key, *not_null_cols)
        ),
        *(
            Check(layer, table, name, ACCEPTED_VALUES, values)
            for name, values in accepted.items()
        ),
    ]


CHECK_SUITE = (
    *declare("source", "agents", "agent_id"),
    *declare("source", "agent_team_history", "history_id", ["agent_id"]),
    *declare("source", "customers", "customer_id"),
    *declare("source", "tickets", "ticket_id", ["customer_id", "agent_id"]),
    *declare("source", "ticket_comments", "comment_id", ["ticket_id"]),
    *declare(
        "staging",
        "stg_agents",
        "agent_id",
        agent_level=domain.AGENT_LEVELS,
        team=domain.TEAMS,
    ),
    *declare("staging", "stg_agent_team_history", "history_id"),
    *declare("staging", "stg_customers", "customer_id", plan=domain.PLANS),
    *declare(
        "staging",
        "stg_tickets",
        "ticket_id",
        priority=domain.PRIORITIES,
        status=domain.STATUSES,
    ),
    *declare(
        "staging", "stg_ticket_comments", "comment_id", author_type=domain.AUTHOR_TYPES
    ),
    *declare(
        "marts", "dim_agents", "agent_key", ["agent_id"], assigned_team=domain.TEAMS
    ),
    *declare(
        "marts", "fct_tickets", "ticket_id", sla_performance=domain.SLA_PERFORMANCES
    ),
    *declare("marts", "fct_agent_performance", "performance_key", ["agent_id"]),
    *declare(
        "marts", "fct_customer_health", "customer_id", health_tier=domain.HEALTH_TIERS
    ),
    *declare(
        "marts",
        "fct_ticket_scores",
        "ticket_id",
        ["predicted_category"],
        escalation_risk_tier=domain.RISK_TIERS,
    ),
)


def get_checks(tables: Iterable[str], kind: str | None = None) -> list[Check]:
    """Return the suite's checks for the named tables, optionally filtered by ``kind``."""
    names = set(tables)
    return [
        check
        for check in CHECK_SUITE
        if check.table in names and kind in (None, check.kind)
    ]


def find_failing_values(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return each failing value with its check metadata and row count."""
    metadata_df = broadcast(_build_check_metadata(tables, checks))
    failures_df = _find_failing_values(tables, checks).join(metadata_df, "check")
    return failures_df.select(*CHECK_COLUMNS, "value", "occurrences")


def evaluate_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[Check] | None = None
) -> DataFrame:
    """Return one result row per check, defaulting to the suite's checks for ``tables``.

    Failed checks do not raise. ``failures`` counts rows for ``not_null`` and distinct values for
    the other check types.
    """
    checks = get_checks(tables) if checks is None else checks
    weight = when(col("value").isNull(), col("occurrences")).otherwise(1)
    counts_df = (
        _find_failing_values(tables, checks)
        .groupBy("check")
        .agg(F.sum(weight).alias("failures"))
    )
    return (
        _build_check_metadata(tables, checks)
        .join(broadcast(counts_df), "check", "left")
        .select("layer", *CHECK_COLUMNS, coalesce("failures", lit(0)).alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def summarize(results_df: DataFrame) -> DataFrame:
    """Count the checks run, passed and failed, per layer and in total."""
    return (
        results_df.rollup("layer")
        .agg(
            count("*").alias("checks"),
            count_if("passed").alias("passed"),
            count_if(~col("passed")).alias("failed"),
            F.sum("failures").alias("failures"),
        )
        .fillna({"layer": "total"})
    )


def _find_failing_values(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return failing values and their row counts, keyed by the check's index in ``checks``.

    A table's uniqueness scan also evaluates its other checks, unless another layer shares the scan.
    """
    shared_layers = (
        _SHARED_KEY_LAYERS
        if _SHARED_KEY_LAYERS.issubset(check.layer for check in checks)
        else set()
    )
    single_scan_tables = {
        c.table for c in checks if c.kind == UNIQUE and c.layer not in shared_layers
    }
    key_scan_checks: dict[str, dict[int, Check]] = {}
    other_checks: dict[str, dict[int, Check]] = {}
    for check_id, check in enumerate(checks):
        if check.kind == UNIQUE or check.table in single_scan_tables:
            key_scan_checks.setdefault(check.layer, {})[check_id] = check
        else:
            other_checks.setdefault(check.table, {})[check_id] = check

    failure_dfs = [
        _find_duplicate_keys(tables, group) for group in key_scan_checks.values()
    ]
    if other_checks:
        violations_df = union_all(
            _scan_violations(tables[t], group) for t, group in other_checks.items()
        )
        failure_dfs.append(violations_df.groupBy("check", "value").count())
    return union_all(failure_dfs).withColumnRenamed("count", "occurrences")


def _find_duplicate_keys(
    tables: Mapping[str, DataFrame], checks: Mapping[int, Check]
) -> DataFrame:
    """Find a layer's duplicate keys, and other violations from the same scans, in one shuffle.

    Checks are tagged with their index within the layer. As long as staging passes the raw keys
    through unchanged, both layers have the same query plan and Spark shuffles the keys only once.
    """
    checks_by_table: dict[str, dict[int, Check]] = {}
    for local_index, check in enumerate(checks.values()):
        checks_by_table.setdefault(check.table, {})[local_index] = check
    values_df = union_all(
        _scan_violations(tables[table], group)
        for table, group in checks_by_table.items()
    )
    counts_df = (
        values_df.withColumnRenamed("check", "place").groupBy("place", "value").count()
    )
    check_id = lit(list(checks))[col("place")]
    max_count = lit([1 if check.kind == UNIQUE else 0 for check in checks.values()])[
        col("place")
    ]
    return counts_df.filter(col("count") > max_count).select(
        check_id.alias("check"), "value", "count"
    )


def _scan_violations(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    """Run a table's checks in one scan; predicate pushdown skips row groups that cannot fail."""
    conditions = {check_id: check.fault() for check_id, check in checks.items()}
    structs = [
        struct(when(conditions[i], i).alias("check"), c.value())
        for i, c in checks.items()
    ]
    candidates_df = df.filter(reduce(or_, conditions.values()))
    return candidates_df.select(inline(array(structs))).filter(isnotnull("check"))


def _build_check_metadata(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    return create_literal_df(
        tables[checks[0].table].sparkSession,
        (
            (i, check.layer, check.table, check.column, check.kind)
            for i, check in enumerate(checks)
        ),
        "check int, layer string, table_name string, column_name string, check_type string",
    )
