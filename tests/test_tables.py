"""Check that stored tables never expose partial writes or lose data."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, lit, raise_error

from desklens.operators.bounded import create_literal_df
from desklens.sources import tables
from desklens.sources.schemas import SchemaError
from desklens.sources.tables import MissingTableError
from desklens.sources.warehouse import Warehouse
from tests.helpers import Stopped, records_by_key, stopping_at


@pytest.fixture
def table(warehouse):
    return warehouse.table("live", "things")


@pytest.fixture
def rows(spark):
    return lambda data: create_literal_df(spark, data.items(), "name string, value int")


def collect_values_by_name(df) -> dict:
    return {name: row["value"] for name, row in records_by_key(df, "name").items()}


def test_missing_table_error_includes_table_name(table):
    with pytest.raises(MissingTableError, match="live/things"):
        table.read()


def test_reader_keeps_snapshot_after_replace(table, rows):
    table.replace(rows({"a": 1}))
    snapshot_df = table.read()
    table.replace(rows({"b": 2}))
    assert (
        collect_values_by_name(snapshot_df),
        collect_values_by_name(table.read()),
    ) == ({"a": 1}, {"b": 2})


def test_failed_or_interrupted_write_preserves_previous_version(table, rows):
    table.replace(rows({"a": 1}))
    failing_df = (
        rows({"b": 2}).repartition(2).withColumn("value", raise_error("disk full"))
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df.withColumn("value", col("value").cast("int")))
    with stopping_at("things"), pytest.raises(Stopped):
        table.replace(rows({"c": 3}))
    assert collect_values_by_name(table.read()) == {"a": 1}
    table.append(rows({"d": 4}))
    assert collect_values_by_name(table.read()) == {"a": 1, "d": 4}


def test_upsert_handles_inserts_updates_deletes_and_null_keys(table, rows):
    table.upsert(rows({"a": 1, "b": 2, None: 3, "z": None}), ["name"], isnull("value"))
    snapshot_df = table.read()
    table.upsert(rows({"a": None, None: 30, "c": 4}), ["name"], isnull("value"))
    assert collect_values_by_name(table.read()) == {"b": 2, None: 30, "c": 4}
    table.upsert(rows({"a": 10, "c": None}), ["name"], isnull("value"))
    assert collect_values_by_name(table.read()) == {"a": 10, "b": 2, None: 30}
    assert collect_values_by_name(snapshot_df) == {"a": 1, "b": 2, None: 3}


def test_pending_upserts_are_merged_without_restoring_deleted_rows(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_RUN", 2)
    for change in ({"a": 1, "b": 1}, {"a": None}, {"c": 1}, {"c": 2}, {"d": 1}):
        table.upsert(rows(change), ["name"], isnull("value"))
    assert table.state().versions == [1, 4, 5, 6]
    assert collect_values_by_name(table.read()) == {"b": 1, "c": 2, "d": 1}


def test_pending_appends_are_merged_once_without_duplicating_rows(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_RUN", 2)
    for name in "abcdef":
        table.append(rows({name: 1}))
    # Versions 4 and 7 each merge the two preceding versions; 7 does not rewrite 4.
    assert table.state().versions == [1, 4, 7, 8]
    assert collect_values_by_name(table.read()) == dict.fromkeys("abcdef", 1)


def test_compaction_preserves_rows_metadata_and_superseded_versions(table, rows):
    table.replace(rows({"a": 1, "b": 2}), ["name"], notes={"source": 5})
    table.upsert(rows({"a": 3}), ["name"])
    table.compact()
    state = table.state()
    assert (state.versions, state.key, state.notes) == ([3], ["name"], {"source": 5})
    assert collect_values_by_name(table.read()) == {"a": 3, "b": 2}
    assert [Path(version_dir).is_dir() for version_dir in table.superseded()] == [
        True,
        True,
    ]


def test_writes_must_match_table_key_and_schema(table, rows):
    table.replace(rows({"a": 1}), ["name"])
    with pytest.raises(ValueError, match="has the key"):
        table.append(rows({"b": 1}))
    with pytest.raises(SchemaError, match="value is missing"):
        table.upsert(rows({"b": 1}).drop("value"), ["name"])


def test_catalog_exposes_pending_changes_but_not_uncommitted_writes(
    spark, warehouse, table, rows
):
    def read_from_catalog():
        return collect_values_by_name(spark.table(warehouse.attach("live", "things")))

    table.replace(rows({"a": 1, "b": 2, None: 3}), ["name"])
    assert read_from_catalog() == {"a": 1, "b": 2, None: 3}
    for change in ({"a": None, "c": 4}, {None: 30, "c": 40}):
        table.upsert(rows(change), ["name"], isnull("value"))
    with stopping_at("things"), pytest.raises(Stopped):
        table.upsert(rows({"b": 0}), ["name"])
    assert read_from_catalog() == {"b": 2, "c": 40, None: 30}
    table.upsert(rows({"d": 5}), ["name"])
    assert read_from_catalog() == {"b": 2, "c": 40, "d": 5, None: 30}
    table.compact()
    assert read_from_catalog() == {"b": 2, "c": 40, "d": 5, None: 30}


def test_catalog_reflects_partitioning_and_schema_changes(spark, warehouse, rows):
    warehouse.publish("marts", "things", rows({"a": 1}))
    assert collect_values_by_name(spark.table("marts.things")) == {"a": 1}

    partitioned_df = warehouse.publish(
        "marts", "things", rows({"b": 2, None: 3}), ["name"]
    )
    assert all("name=" in file for file in partitioned_df.inputFiles())
    assert partitioned_df.columns == ["name", "value"]
    assert collect_values_by_name(spark.table("marts.things")) == {"b": 2, None: 3}

    warehouse.publish("marts", "things", rows({"c": 4}).withColumn("added", lit(True)))
    assert spark.table("marts.things").columns == ["name", "value", "added"]


def test_layer_schema_name_is_configurable(spark, tmp_path, rows):
    Warehouse(spark, tmp_path / "it's mine", {"marts": "dev"}).publish(
        "marts", "t", rows({"a": 1})
    )
    assert collect_values_by_name(spark.table("dev.t")) == {"a": 1}
    with pytest.raises(ValueError, match="schema name"):
        Warehouse(spark, tmp_path, {"marts": "a b"})
    with pytest.raises(ValueError, match="unknown layer"):
        Warehouse(spark, tmp_path, {"gold": "marts"})


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse, rows):
    warehouse.publish("reports", "first", rows({"a": 1}))
    rows({"theirs": 1}).write.saveAsTable("reports.taken")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.declare("reports", "taken", warehouse.root, rows({}).schema)
    assert collect_values_by_name(spark.table("reports.taken")) == {"theirs": 1}
