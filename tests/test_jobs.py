"""Tests for the output and error handling of the load, build and report jobs."""

from __future__ import annotations

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from desklens.data import SupportData
from desklens.operators import checks
from desklens.plans import build, load, reports
from desklens.queries import DEFAULT_AS_OF, marts, staging
from desklens.sources.landing import Landing
from desklens.sources.schemas import LANDING_SCHEMAS, RAW_TABLES, SchemaError
from tests import messy
from tests.helpers import (
    assert_frames_equal,
    column,
    records_by_key,
    write_landing_files,
    to_records,
)

VALID_SOURCE_ROWS = {
    "agents": [
        {"agent_id": "a", "level": "mid", "team": "billing", "hire_date": "2024-01-01"}
    ],
    "agent_team_history": [
        {
            "history_id": "h",
            "agent_id": "a",
            "team": "billing",
            "effective_from": "2024-01-11",
        }
    ],
    "customers": [
        {"customer_id": "c", "plan": "pro", "created_at": "2024-01-31T00:00:00"}
    ],
    "tickets": [
        {"ticket_id": "t", "customer_id": "c", "agent_id": "a", "status": "solved"}
    ],
    "ticket_comments": [
        {"comment_id": "m", "ticket_id": "t", "author_type": "customer"}
    ],
}


def read_reports(warehouse):
    return {
        name: warehouse.read("reports", name)
        for name in (warehouse.root / "reports").names()
    }


def get_top_ranked(rows, key_col, metric_col):
    sort_keys = (
        (-row[metric_col], row[key_col])
        for row in rows
        if None not in (row[key_col], row[metric_col])
    )
    return min(sort_keys)[1]


def test_load_is_idempotent_and_converts_nan_to_null(spark, messy_dir, warehouse):
    for _ in range(2):
        loaded_tables = load.load_raw_tables(Landing(spark, messy_dir), warehouse)
    source_rows = messy.tables()
    expected = {
        (
            table,
            field.name,
            position,
            field.dataType.simpleString(),
            len(source_rows[table]),
            sum(row[field.name] in (None, math.nan) for row in source_rows[table]),
        )
        for table in RAW_TABLES
        for position, field in enumerate(LANDING_SCHEMAS[table], start=1)
    }
    assert len(expected) == 46
    assert sorted(load.describe_columns(loaded_tables).collect()) == sorted(expected)
    comments = pq.read_table(f"{messy_dir}/ticket_comments.parquet")
    assert_frames_equal(spark.table("raw.ticket_comments"), comments)


def test_load_rejects_missing_table_or_invalid_schema_before_writing(
    spark, tmp_path, warehouse
):
    landing_dir = write_landing_files(
        tmp_path,
        **{
            name: rows
            for name, rows in VALID_SOURCE_ROWS.items()
            if name != "customers"
        },
    )
    with pytest.raises(FileNotFoundError, match="customers has not been delivered"):
        load.load_raw_tables(Landing(spark, landing_dir), warehouse)
    pq.write_table(
        pa.table({"customer_id": ["c"], "mrr": ["12"]}), tmp_path / "customers.parquet"
    )
    with pytest.raises(SchemaError, match="plan is missing.*mrr is string, not double"):
        load.load_raw_tables(Landing(spark, landing_dir), warehouse)
    assert not warehouse.root.exists()


def test_built_in_queries_do_not_overwrite_catalog_tables(
    spark, tmp_path, messy_dir, warehouse
):
    raw_names = load.attach_landed_tables(
        Landing(spark, write_landing_files(tmp_path, **VALID_SOURCE_ROWS)), warehouse
    )
    build.build_support_marts(raw_names, warehouse, DEFAULT_AS_OF)
    for query in (marts.fct_tickets, staging.stg_tickets):
        assert query(spark, messy_dir).count() == 400
    for name in ("raw.tickets", "staging.stg_tickets", "marts.fct_tickets"):
        assert column(spark.table(name), "ticket_id") == ["t"]


def test_strict_mode_skips_only_models_downstream_of_failed_check(
    spark, tmp_path, warehouse
):
    landing_dir = write_landing_files(
        tmp_path,
        **VALID_SOURCE_ROWS | {"customers": [{"customer_id": "c", "plan": "trial"}]},
    )
    raw_names = load.attach_landed_tables(Landing(spark, landing_dir), warehouse)
    summary_df = build.build_support_marts(
        raw_names, warehouse, DEFAULT_AS_OF, strict=True
    )
    models = records_by_key(summary_df, "model")
    skipped = {name for name, model in models.items() if model["row_count"] is None}
    assert skipped == {"fct_tickets", "fct_agent_performance", "fct_customer_health"}
    assert [name for name, model in models.items() if model["failed_checks"]] == [
        "stg_customers"
    ]
    assert not warehouse.table("marts", "fct_tickets").exists()


def test_full_refresh_handles_empty_source_tables(spark, tmp_path):
    row_counts_df = marts.full_refresh(
        spark, write_landing_files(tmp_path, **dict.fromkeys(LANDING_SCHEMAS, ()))
    )
    assert column(row_counts_df, "row_count") == [0] * 11


def test_as_of_date_is_configurable(spark, tmp_path):
    landing_dir = write_landing_files(tmp_path, **VALID_SOURCE_ROWS)
    as_of = date(2024, 3, 1)
    assert column(marts.dim_agents(spark, landing_dir, as_of), "days_in_role") == [50]
    assert column(
        marts.fct_customer_health(spark, landing_dir, as_of), "tickets_per_month"
    ) == [0.5]


def test_checks_count_nulls_by_row_and_other_failures_by_distinct_value(
    spark, tmp_path
):
    agent_ids = ["a", "a", "a", "b", "b", "A", "", None, None]
    agents = [
        {"agent_id": agent_id, "level": "lead", "team": None} for agent_id in agent_ids
    ]
    staged_df = SupportData(spark, write_landing_files(tmp_path, agents=agents)).staged(
        "agents"
    )
    results = to_records(checks.evaluate_checks({"stg_agents": staged_df}))
    assert {(r["column_name"], r["check_type"]): r["failures"] for r in results} == {
        ("agent_id", "unique"): 2,
        ("agent_id", "not_null"): 2,
        ("agent_level", "accepted_values"): 1,
        ("team", "accepted_values"): 0,
    }
