"""Marts updated from the change feeds match a full SQL rebuild over the merged tickets and history."""

from __future__ import annotations

import re

import pytest
from desklens.operators import joins
from desklens.plans import feeds
from desklens.queries import marts, plain_sql
from tests.helpers import by_sql, records_by_key, run_sql

KEYS = {
    "dim_agents": "agent_key",
    "fct_tickets": "ticket_id",
    "fct_agent_performance": "performance_key",
    "fct_customer_health": "customer_id",
}
MERGE_QUERIES_BY_TABLE = {
    "stg_tickets": ("tickets_upsert", "* EXCLUDE (updated_at)"),
    "stg_agent_team_history": (
        "scd2_merge_team_changes",
        "source_id AS history_id, * EXCLUDE (origin, source_id)",
    ),
}


def rebuilt(mart, data_dir):
    statement = plain_sql.statement(mart)
    for staging_table, (merge_query, columns) in MERGE_QUERIES_BY_TABLE.items():
        replacement = f"{staging_table} AS (SELECT {columns} FROM {merge_query}), exported_{staging_table} AS ("
        statement = re.sub(rf"\b{staging_table} AS \(", replacement, statement)
    merged_tables = {
        name: by_sql(name, data_dir) for name, _ in MERGE_QUERIES_BY_TABLE.values()
    }
    return run_sql(statement, data_dir, **merged_tables)


def diff_mart_rows(mart, data_dir):
    before, after = (
        records_by_key(build(mart, data_dir), KEYS[mart]) for build in (by_sql, rebuilt)
    )
    yield from ((mart, key, "delete", []) for key in before.keys() - after.keys())
    yield from ((mart, key, "insert", []) for key in after.keys() - before.keys())
    for key in before.keys() & after.keys():
        changed_columns = sorted(
            name
            for name, new_value in after[key].items()
            if before[key][name]
            != (
                pytest.approx(new_value, abs=1e-9)
                if type(new_value) is float
                else new_value
            )
        )
        if changed_columns:
            yield mart, key, "update", changed_columns


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_detection_does_not_recompute_ticket_merge(
    spark, messy_dir, monkeypatch, capsys
):
    original_hot_shares = joins._hot_shares

    def hot_shares_spy(df, key):
        if "ticket_id" in df.columns:
            df.explain()
        return original_hot_shares(df, key)

    monkeypatch.setattr(joins, "_hot_shares", hot_shares_spy)
    marts.apply_feeds_to_marts(spark, messy_dir)
    plans = capsys.readouterr().out
    assert plans.count("FileScan") == plans.count("Physical Plan") == 4


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("words", [1, 32, 2**19])
def test_anti_join_is_exact_regardless_of_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    df = spark.range(3000).selectExpr(
        "id", "nullif(id % 500, 0) a", "nullif(id % 3, 0) b"
    )
    unmatched_df = joins.anti_join(df, df.filter("id < 400"), ["a", "b"])
    assert unmatched_df.columns == df.columns
    assert sorted(row.id for row in unmatched_df.collect()) == [
        n for n in range(3000) if n % 1500 >= 400
    ]
