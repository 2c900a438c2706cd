"""Run data quality checks and save their results."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from desklens.operators import audits, checks
from desklens.operators.bounded import create_literal_df
from desklens.operators.staging import stage_table, staging_name
from desklens.sources.warehouse import Warehouse

RESULTS_TABLE = "check_results"

_log = logging.getLogger(__name__)


def run_checks(tables: Mapping[str, DataFrame]) -> list[Row]:
    """Run the checks declared for the tables, log failures, and return one row per check."""
    results = checks.evaluate_checks(tables).collect() if tables else []
    for result in results:
        if not result.passed:
            _log.warning(
                "%(table_name)s.%(column_name)s failed %(check_type)s %(failures)d time(s)",
                result.asDict(),
            )
    return results


def save_check_results(results: Sequence[Row], warehouse: Warehouse) -> DataFrame:
    """Replace the saved results for the checked tables and return the full results table."""
    results_df = create_literal_df(warehouse.spark, results, checks.RESULT_SCHEMA)
    results_table = warehouse.table("quality", RESULTS_TABLE)
    if results_table.exists():
        is_rechecked = col("table_name").isin({result.table_name for result in results})
        results_df = results_table.read().filter(~is_rechecked).unionByName(results_df)
    # A single partition is enough: the table has only one row per declared check.
    return warehouse.publish("quality", RESULTS_TABLE, results_df.coalesce(1))


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the five marts that have declared checks."""
    names = dict.fromkeys(
        check.table for check in checks.CHECK_SUITE if check.layer == "marts"
    )
    return {name: warehouse.read("marts", name) for name in names}


def run_suite(raw: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Check the raw tables, staging models and published marts, and return a summary."""
    staged = {staging_name(table): stage_table(table, df) for table, df in raw.items()}
    results = run_checks({**raw, **staged, **read_marts(warehouse)})
    return checks.summarize(save_check_results(results, warehouse))


def quarantine_unparseable_timestamps(
    raw: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Save unparseable date and timestamp strings, which staging silently casts to null."""
    return warehouse.publish(
        "quality", "unreadable_times", audits.find_unparseable_timestamps(raw)
    )
