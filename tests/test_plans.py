"""Tests for physical plan properties that determine query performance at scale."""

from __future__ import annotations

import re

import pytest

from desklens import domain
from desklens.data import SupportData
from desklens.operators import checks
from desklens.queries import changes, customers, features, quality, scores
from desklens.sources.scratch import materialize
from tests.helpers import session_settings

FORBIDDEN_PLAN_PATTERNS = (
    "EvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, messy_dir) -> SupportData:
    return SupportData(spark, messy_dir)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "query",
    [
        changes.tickets_team_asof,
        customers.customer_latest_category,
        features.tfidf_weights,
        features.stratified_split,
        scores.high_value_at_risk_queue,
    ],
)
def test_row_level_queries_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, messy_dir, plan_of, query
):
    plan = plan_of(query(spark, messy_dir))
    assert [pattern for pattern in FORBIDDEN_PLAN_PATTERNS if pattern in plan] == []


def test_filters_are_pushed_down_to_scan(data, plan_of):
    assert "EqualTo(author_type,customer)" in plan_of(data.examples())
    weekly_plan = plan_of(data.agent_weeks())
    assert "In(status, [closed,solved])" in weekly_plan
    assert "EqualTo(is_current,true)" in weekly_plan


def test_small_dimensions_use_broadcast_joins(spark, data, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(data.fct_tickets())
    assert len(re.findall(r"BroadcastHashJoin .* LeftOuter", plan)) == 2


@pytest.mark.usefixtures("as_if_huge")
def test_large_dimensions_are_salted_and_never_broadcast(data, plan_of):
    plan = plan_of(data.fct_tickets())
    assert "Broadcast" not in plan
    assert len(re.findall(r"hashpartitioning\(\w+_id#\d+, _salt", plan)) == 2


def test_comments_are_partially_aggregated_before_shuffle(spark, messy_dir, plan_of):
    plan = plan_of(features.first_customer_comment(spark, messy_dir))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_min_by")


@pytest.mark.parametrize(
    ("query", "times"),
    [(quality.sla_field_audit, 3), (customers.repeat_contact_rate, 1)],
)
def test_each_timestamp_column_is_parsed_once(spark, messy_dir, plan_of, query, times):
    assert plan_of(query(spark, messy_dir)).count("timestamp_seconds") == times


@pytest.mark.parametrize(
    ("copies", "failures"), [(0, [0, 0, 0, 0]), (1, [1, 2, 1, 2]), (2, [3, 4, 2, 2])]
)
def test_mart_checks_share_one_scan(spark, plan_of, copies, failures):
    team = domain.TEAMS[0]
    rows = [
        ("twice", "a", team),
        ("twice", "b", "twice"),
        ("", "a", ""),
        ("once", None, None),
        (None, "a", team),
        (None, "a", ""),
    ]
    schema = "agent_key string, agent_id string, assigned_team string"
    mart_df = materialize(spark.createDataFrame(rows * copies, schema))
    results_df = checks.evaluate_checks({"dim_agents": mart_df})
    assert plan_of(results_df).count("FileScan") == 1
    failure_counts = {
        (row.column_name, row.check_type): row.failures for row in results_df.collect()
    }
    assert [
        failure_counts[c.column, c.kind] for c in checks.get_checks(["dim_agents"])
    ] == failures


def test_raw_and_staging_key_checks_share_one_shuffle(data, plan_of):
    results_df = checks.evaluate_checks({**data.raw_tables(), **data.staging_models()})
    results_df.collect()
    assert "ReusedExchange" in plan_of(results_df)
