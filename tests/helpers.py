"""Test helpers for writing input data and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from desklens.queries import plain_sql
from desklens.sources.schemas import LANDING_SCHEMAS
from desklens.sources.versions import VersionedFolder

Record = dict[str, Any]

NON_UTC_CONF = {"spark.sql.session.timeZone": "America/Los_Angeles"}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def write_landing_files(folder: Path, **tables: Iterable[Record]) -> str:
    """Add a Parquet file to each given table in a landing directory; missing columns are null."""
    for table, rows in tables.items():
        table_dir = folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(LANDING_SCHEMAS[table])
        )
        # Write, then rename, so that a running stream never sees a partial file.
        pq.write_table(arrow_table, table_dir / "_arriving")
        (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def by_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named query's reference SQL against a landing directory."""
    return run_sql(plain_sql.statement(name), data_dir)


def run_sql(statement: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run a statement in DuckDB against the landing tables and any additional ``tables``."""
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(name, table)
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(statement).to_arrow_table()


def to_records(df: DataFrame | pa.Table) -> list[Record]:
    """Return the rows as dictionaries, with timestamps as naive UTC datetimes."""
    return [
        {
            name: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for name, v in row.items()
        }
        for row in _as_arrow(df).to_pylist()
    ]


def column(df: DataFrame, name: str) -> list[Any]:
    """Collect one column's values in row order."""
    return [row[name] for row in to_records(df.select(name))]


def records_by_key(df: DataFrame | pa.Table, key: str) -> dict[Any, Record]:
    """Index the rows by the ``key`` column, asserting that it is unique."""
    records = to_records(df)
    by_key = {row[key]: row for row in records}
    assert len(by_key) == len(records), f"{key} is not unique"
    return by_key


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order and floating-point summation error."""
    actual_table = _as_arrow(actual)
    expected_table = _as_arrow(expected)
    assert _types(actual_table) == _types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for left, right in zip(
        *(sorted(to_records(t), key=_order) for t in (actual_table, expected_table)),
        strict=True,
    ):
        assert all(
            _is_close(left[name], right[name]) for name in left
        ), f"\n{left}\n!=\n{right}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def paths_for_large_data(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths: salted joins and no broadcasts."""
    no_broadcast_settings = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, no_broadcast_settings
    ):
        patch.setattr("desklens.operators.joins.BROADCAST_BYTES", -1)
        yield


@contextmanager
def stopping_at(folder_name: str) -> Iterator[None]:
    """Simulate a crash after the named table or model is written but before it is published."""
    original_publish = VersionedFolder.publish

    def publish_or_fail(folder: VersionedFolder, number: int, manifest: Record) -> None:
        if folder.root.path.endswith(f"/{folder_name}"):
            raise Stopped(folder_name)
        original_publish(folder, number, manifest)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedFolder, "publish", publish_or_fail)
        yield


def _as_arrow(df: DataFrame | pa.Table) -> pa.Table:
    return df.toArrow() if isinstance(df, DataFrame) else df


def _types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _order(row: Record) -> list[str]:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values + [
        f"{value:.9g}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
