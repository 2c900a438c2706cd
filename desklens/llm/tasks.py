"""Run NumPy code on Arrow batches inside Spark tasks and materialize the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from desklens.llm.arrays import sizes_to_offsets, find_run_bounds
from desklens.shipping import ship_library
from desklens.sources.scratch import materialize

Columns = Mapping[str, Any]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch and cast the named columns it yields to ``schema``."""
    return _map_partitions(df, lambda batches: map(func, batches), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but call ``func`` once per partition with all of its batches."""
    return _map_partitions(df, lambda batches: [func(batches)], schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, list[slice]], Iterable[Columns]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the row slice of each group.

    Unlike ``applyInArrow``, this packs many small groups into one batch. Keys must not be null,
    and the caller must ensure that group sizes are bounded.
    """

    def process_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Iterable[Columns]]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            *complete_groups, last_group = _groups(batch, keys)
            pending_group = batch[last_group]
            if complete_groups:
                yield func(batch[: last_group.start], complete_groups)
        if pending_group is not None:
            yield func(pending_group, [slice(0, len(pending_group))])

    grouped_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return _map_partitions(grouped_df, process_batches, schema)


def split_batch(
    batch: pa.RecordBatch, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices holding at most ``max_bytes`` of ``column``, plus one row."""
    starts = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
    for start, end in pairwise(find_run_bounds(starts // max_bytes)):
        yield batch[start:end]


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect ``df``, which must be bounded in size, and clean up its shuffle files."""
    with _enable_shuffle_cleanup(df.sparkSession):
        # The config is read when a DataFrame is created, so create a new one.
        return df.select("*").toArrow()


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small Arrow batches within this context, since an executor holds many copies of them."""
    return _override_conf(spark, _ARROW_BATCH_BYTES_CONF, "4m")


def disable_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable Parquet compression within this context, for tables that are read frequently."""
    return _override_conf(spark, _PARQUET_CODEC_CONF, "uncompressed")


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def _map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable[Columns]]],
    schema: str,
) -> DataFrame:
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in func(batch for batch in batches if len(batch)):
            for columns in results:
                yield pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _groups(batch: pa.RecordBatch, keys: Sequence[str]) -> list[slice]:
    bounds = find_run_bounds(
        *(batch[key].to_numpy(zero_copy_only=False) for key in keys)
    )
    return [slice(start, end) for start, end in pairwise(bounds.tolist())]
