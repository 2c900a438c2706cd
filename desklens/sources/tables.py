"""Parquet tables with atomic overwrite, append and upsert.

Spark's overwrite mode deletes the old files before the new ones exist, and plain Parquet has no
merge. Each write therefore goes to a new version directory, which is published once complete.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from desklens.operators.groups import last_per_key
from desklens.operators.joins import anti_join
from desklens.sources.files import Location
from desklens.sources.schemas import enforce_schema
from desklens.sources.sizes import MEGABYTE, input_bytes
from desklens.sources.versions import VERSION, VersionedFolder

# Delta versions are compacted in groups of this size, once each, so that reads open few files.
MERGE_RUN = 64

# Unlike Spark's default codec, zstd also compresses ids and other non-repeating text.
_CODEC = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Target on-disk input size per write task, when each task writes a file to every partition.
_WRITER_BYTES = 32 * MEGABYTE

# Spark's partition name for null values, and a directory that Spark's file listing skips.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SET_ASIDE = "_set_aside/rows"

_REMOVED = "_removed"


class MissingTableError(FileNotFoundError):
    """No version of a table has been published."""


@dataclass(frozen=True)
class TableState:
    """Metadata for a table snapshot. The first ``settled`` versions are already compacted."""

    versions: list[int]
    settled: int
    columns: dict[str, Any]
    key: list[str]
    partition_by: list[str]
    notes: dict[str, Any]

    @property
    def schema(self) -> StructType:
        """The table schema, with columns in their declared order."""
        return StructType.fromJson(self.columns)

    @property
    def stored_schema(self) -> StructType:
        """The on-disk schema, including the tombstone flag and the version partition column."""
        return self.schema.add(_REMOVED, "boolean").add(VERSION, "long")

    def query(self, folder: str) -> str:
        """``Table.read`` as SQL, given the catalog name of the folder that holds all versions."""
        columns = ", ".join(f"`{name}`" for name in self.schema.names)
        if len(self.versions) == 1:
            return f"SELECT {columns} FROM {folder}"
        base_version = self.versions[0]
        version_list = ", ".join(map(str, self.versions))
        published = f"{folder} WHERE {VERSION} IN ({version_list})"
        if not self.key:
            return f"SELECT {columns} FROM {published}"
        key_columns = ", ".join(f"`{name}`" for name in self.key)
        join_condition = " AND ".join(
            f"base.`{name}` <=> changes.`{name}`" for name in self.key
        )
        return f"""
            WITH base AS (SELECT * FROM {published} AND {VERSION} = {base_version}),
            changes AS (SELECT * FROM {published} AND {VERSION} > {base_version}),
            newest AS (SELECT max_by(struct(*), {VERSION}) AS picked FROM changes GROUP BY {key_columns})
            SELECT {columns} FROM base ANTI JOIN changes ON {join_condition}
            UNION ALL
            SELECT {columns} FROM (SELECT picked.* FROM newest) WHERE NOT {_REMOVED}
        """


class Table:
    """A merge-on-read table: a base version plus delta versions from later appends or upserts.

    An upsert writes only the changed rows, so its cost scales with the change rather than the
    table. Reads merge the deltas with the base; ``compact`` rewrites them as a new base version.
    """

    def __init__(self, location: Location) -> None:
        self.location = location
        self.folder = VersionedFolder(location)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.folder.latest() is not None

    def state(self) -> TableState:
        """Return the latest published state, or raise ``MissingTableError`` if there is none."""
        latest = self.folder.latest()
        if latest is None:
            raise MissingTableError(
                f"no table has been published at {self.location.path}"
            )
        return TableState(**latest.record)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current snapshot. ``key_filter`` can select keys before deltas are merged."""
        state = self.state()
        versions = state.versions
        if not state.key or len(versions) == 1:
            return key_filter(self._scan(state, versions)).select(state.schema.names)
        base_df, delta_df = (
            key_filter(self._scan(state, subset))
            for subset in (versions[:1], versions[1:])
        )
        upserted_df = last_per_key(delta_df, state.key, [VERSION]).filter(
            ~col(_REMOVED)
        )
        unchanged_df = anti_join(base_df, delta_df, state.key)
        return unchanged_df.unionByName(upserted_df).select(state.schema.names)

    def unmerged(self) -> DataFrame:
        """Scan without merging, for estimates. Includes superseded and deleted rows."""
        state = self.state()
        return self._scan(state, state.versions).select(state.schema.names)

    def replace(
        self,
        rows: DataFrame,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
        shuffled: bool = False,
    ) -> None:
        """Overwrite the table with ``rows``, publishing the ``notes`` metadata in the same commit.

        Set ``shuffled`` if a join has just shuffled the rows, to avoid another shuffle by partition.
        Each partition then has more files, but at most one per shuffle partition.
        """
        state = TableState(
            versions=[],
            settled=1,
            columns=rows.schema.toNullable().jsonValue(),
            key=list(key),
            partition_by=list(partition_by),
            notes=dict(notes or {}),
        )
        self._write(rows, state, shuffled)

    def append(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append rows, creating the table with the given partitioning if it does not exist."""
        if not self.exists():
            self.replace(rows, partition_by=partition_by)
            return
        state = self._state_to_extend([])
        self._write(enforce_schema(rows, state.schema, self.location.path), state)

    def append_or_set_aside(
        self, rows: DataFrame, partition_column: str, remark: str
    ) -> DataFrame:
        """Append rows with a non-null ``partition_column``; read back and return the rejected rest.

        A single write covers both, so ``rows`` is computed once. Rejected rows are moved to a hidden
        directory before the version is published. Only they expose the ``remark`` column, which is
        not part of the table schema.
        """
        if self.exists():
            state = self._state_to_extend([])
        else:
            columns = rows.drop(remark).schema.toNullable().jsonValue()
            state = TableState(
                [], 1, columns, key=[], partition_by=[partition_column], notes={}
            )
        if state.partition_by != [partition_column]:
            raise ValueError(
                f"{self.location.path} is not partitioned by {partition_column}"
            )
        schema = state.schema.add(rows.schema[remark])
        rows = enforce_schema(rows, schema, self.location.path)
        number = self._write_files(rows, state)
        version_dir = self.folder.location(number)
        rejected_df = rows.limit(0)
        null_partition_dir = version_dir / f"{partition_column}={_NULL_PARTITION}"
        rejected_dir = version_dir / _SET_ASIDE
        if null_partition_dir.exists():
            null_partition_dir.move_to(rejected_dir)
            rejected_df = self.location.spark.read.schema(schema).parquet(
                rejected_dir.path
            )
        self._publish(number, state)
        return rejected_df

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        remove_if: Column | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Insert or update rows by ``key``; a row matching ``remove_if`` deletes its key.

        ``key`` must be unique in ``rows``. Key comparison is null-safe.
        """
        is_deleted = lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        if not self.exists():
            self.replace(rows.filter(~is_deleted), key, notes=notes)
            return
        state = self._state_to_extend(list(key))
        delta_df = enforce_schema(rows, state.schema, self.location.path).withColumn(
            _REMOVED, is_deleted
        )
        self._write(
            delta_df, dataclasses.replace(state, notes={**state.notes, **(notes or {})})
        )

    def compact(self) -> None:
        """Rewrite the base and delta versions as a single version to speed up reads."""
        state = self.state()
        if len(state.versions) > 1:
            self.replace(self.read(), state.key, state.partition_by, state.notes)

    def superseded(self) -> list[str]:
        """List version directories the table no longer reads, for a retention policy to expire."""
        active_versions = self.state().versions
        stale_versions = (
            n
            for n in self.folder.numbers()
            if n < active_versions[-1] and n not in active_versions
        )
        return [self.folder.location(number).path for number in stale_versions]

    def _state_to_extend(self, key: list[str]) -> TableState:
        state = self.state()
        if state.key != key:
            raise ValueError(f"{self.location.path} has the key {state.key}, not {key}")
        compacted = state.versions[: state.settled]
        pending = state.versions[state.settled :]
        if len(pending) < MERGE_RUN:
            return state
        delta_df = self._scan(state, pending)
        merged_df = (last_per_key(delta_df, key, [VERSION]) if key else delta_df).drop(
            VERSION
        )
        self._write(
            merged_df,
            dataclasses.replace(state, versions=compacted, settled=state.settled + 1),
        )
        return self.state()

    def _scan(self, state: TableState, versions: Sequence[int]) -> DataFrame:
        paths = (self.folder.location(number).path for number in versions)
        reader = self.location.spark.read.schema(state.stored_schema)
        return reader.option("basePath", self.location.path).parquet(*paths)

    def _write(
        self, rows: DataFrame, state: TableState, shuffled: bool = False
    ) -> None:
        self._publish(self._write_files(rows, state, shuffled), state)

    def _write_files(
        self, rows: DataFrame, state: TableState, shuffled: bool = False
    ) -> int:
        number = self.folder.next_number()
        if state.partition_by and shuffled:
            rows = rows.coalesce(_num_write_partitions(rows))
        elif state.partition_by:
            # Rebalancing writes few files per partition but still splits skewed ones across tasks.
            rows = rows.hint("rebalance", *state.partition_by)
        writer = rows.write.options(**_CODEC).partitionBy(*state.partition_by)
        writer.parquet(self.folder.location(number).path)
        return number

    def _publish(self, number: int, state: TableState) -> None:
        new_state = dataclasses.replace(state, versions=[*state.versions, number])
        self.folder.publish(number, dataclasses.asdict(new_state))


def _num_write_partitions(rows: DataFrame) -> int:
    spark = rows.sparkSession
    partitions_by_size = math.ceil(input_bytes(rows) / _WRITER_BYTES)
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(partitions_by_size, spark.sparkContext.defaultParallelism), max_partitions
    )
