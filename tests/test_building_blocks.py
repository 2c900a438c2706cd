"""Test the operators that avoid processing large or skewed groups in a single task."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id, udf

from desklens.data import SupportData
from desklens.operators.bounded import collect_bounded, create_literal_df
from desklens.operators.evaluation import roc_auc, roc_counts, thresholds_for_recall
from desklens.operators.joins import _hot_shares, skew_safe_join
from desklens.operators.ordering import with_running_totals
from desklens.queries import changes
from desklens.sources.scratch import materialize
from tests.helpers import (
    assert_frames_equal,
    by_sql,
    column,
    records_by_key,
    write_landing_files,
    to_records,
    session_settings,
)

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}
OUTCOMES_SCHEMA = "is_escalated boolean, escalation_probability double"


@pytest.mark.usefixtures("as_if_huge")
def test_skew_safe_join_distributes_hot_and_null_keys_without_losing_rows(spark):
    join_key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END")
    fact_df = spark.range(9000).withColumn("key", join_key)
    dim_df = spark.range(4000).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    with session_settings(spark, AQE_DISABLED_CONF):
        joined_df = skew_safe_join(fact_df, dim_df, "key", spread_by="id")
        partition_sizes = Counter(
            column(joined_df.select(spark_partition_id().alias("task")), "task")
        )
        assert_frames_equal(
            joined_df, fact_df.join(dim_df, "key", "left").select("id", "key", "twice")
        )
    assert max(partition_sizes.values()) < 9000 / 4


@pytest.mark.usefixtures("as_if_huge")
def test_skew_safe_join_handles_empty_input(spark):
    empty_df = spark.range(0).withColumn("key", col("id"))
    assert skew_safe_join(
        empty_df, spark.range(3).toDF("key"), "key", spread_by="id"
    ).isEmpty()


@pytest.mark.usefixtures("as_if_huge")
def test_detects_hot_keys_in_single_pass(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    @udf("long")
    def counting_key_udf(row_id):
        rows_scanned.add(1)
        return 7 if row_id % 5 == 0 else row_id

    fact_df = spark.range(5000).withColumn("key", counting_key_udf("id"))
    skew_safe_join(fact_df, spark.range(9).toDF("key"), "key", spread_by="id")
    assert rows_scanned.value == 5000


def test_detects_borderline_hot_key_among_nulls_and_rare_keys(spark):
    key_expr = "if(id <= 2000, 'early', CASE id % 5 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE hex(id) END)"
    hot_key_fractions = dict(
        _hot_shares(spark.range(200_000).select(expr(key_expr).alias("key")), "key")
    )
    assert hot_key_fractions == pytest.approx({"early": 0.01, "hot": 0.198}, abs=0.005)


def rows_per_plan_node(executed_df) -> list[int]:
    """Return the output row counts of the physical plan nodes of an already collected DataFrame."""
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    row_counts = []
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.metrics().contains("numOutputRows"):
            row_counts.append(node.metrics().apply("numOutputRows").value())
    return row_counts


@pytest.mark.usefixtures("as_if_huge")
def test_skew_safe_join_replicates_only_hot_keys(spark):
    fact_df = spark.range(1050, numPartitions=1).withColumn(
        "key", expr("if(id < 500, 7, id)")
    )
    with session_settings(spark, AQE_DISABLED_CONF):
        joined_df = skew_safe_join(
            fact_df, spark.range(4000).toDF("key"), "key", spread_by="id"
        )
        joined_df.collect()
    assert 4000 < max(rows_per_plan_node(joined_df)) <= 4000 + 32


@pytest.mark.usefixtures("as_if_huge")
def test_overlapping_intervals_for_one_agent_do_not_cause_join_explosion(
    spark, tmp_path
):
    def to_iso_date(day_offset):
        return (date(1965, 1, 1) + timedelta(day_offset)).isoformat()

    rng = random.Random(3)
    history = [
        {
            "history_id": f"h{i}",
            "agent_id": "a",
            "team": f"team {i}",
            "effective_from": to_iso_date(rng.randrange(4000)),
            "effective_to": rng.choice(
                [None, to_iso_date(rng.randrange(4000)), "9999-12-31"]
            ),
        }
        for i in range(4000)
    ]
    tickets = [
        {
            "ticket_id": f"t{i}",
            "agent_id": "a",
            "created_at": f"{to_iso_date(i)}T09:00:00",
        }
        for i in range(-5, 4005)
    ]
    write_landing_files(tmp_path, agents=[{"agent_id": "a"}], customers=[])
    data_dir = write_landing_files(
        tmp_path, agent_team_history=history, tickets=tickets
    )
    assert_frames_equal(
        changes.tickets_team_asof(spark, data_dir),
        by_sql("tickets_team_asof", data_dir),
    )
    with session_settings(spark, AQE_DISABLED_CONF):
        timeline_df = SupportData(spark, data_dir).team_timeline()
        timeline_df.collect()
    assert max(rows_per_plan_node(timeline_df)) < 50 * len(history)


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 5 + ["b", None]), n, rng.randrange(9))
        for n in range(2000)
    ]
    df = create_literal_df(
        spark, rng.sample(rows, len(rows)), "kind string, n int, value int"
    )
    with session_settings(spark, AQE_DISABLED_CONF):
        totals_df = with_running_totals(
            df, ["kind"], [desc("n")], {"total": col("value")}
        )
        totals = records_by_key(totals_df, "n")
    for group in ("hot", "b", None):
        group_rows = [(n, value) for kind, n, value in reversed(rows) if kind == group]
        assert [totals[n]["total"] for n, _ in group_rows] == list(
            accumulate(v for _, v in group_rows)
        )


def test_roc_auc_matches_pairwise_concordance(spark):
    rng = random.Random(2)
    scores = [None, 0.0, 0.5, 0.5, 1.0, *(rng.random() for _ in range(20))]
    rows = [
        (rng.choice([True, False, False, None]), rng.choice(scores)) for _ in range(300)
    ]
    positives, negatives = (
        [s for label, s in rows if label is target and s is not None]
        for target in (True, False)
    )
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    [result] = to_records(
        roc_auc(roc_counts(create_literal_df(spark, rows, OUTCOMES_SCHEMA)))
    )
    assert list(result.values()) == pytest.approx(
        [len(positives), len(negatives), u_statistic / len(positives) / len(negatives)]
    )


def test_auc_is_null_and_thresholds_are_empty_without_positives(spark):
    counts_df = roc_counts(
        create_literal_df(spark, [(False, 0.2), (False, 0.9)], OUTCOMES_SCHEMA)
    )
    assert to_records(roc_auc(counts_df)) == [
        {"positives": 0, "negatives": 2, "roc_auc": None}
    ]
    assert thresholds_for_recall(counts_df).isEmpty()


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "labels", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 labels"):
        collect_bounded(spark.range(4), "labels", limit=3)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)
