"""Runner for streaming queries that write each micro-batch to the warehouse.

No stream uses a watermark, because late data must never be dropped. A stream's state therefore
holds one row per key. It is stored off-heap in RocksDB and checkpointed to the warehouse's
``streams`` directory, from which a restarted stream or a new executor restores it.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from desklens.sources.warehouse import Warehouse

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count metric would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a file stream.

    Without an ``interval``, such as ``"1 minute"``, the stream processes all available files and
    stops. A backlog is split into batches of ``batch_bytes``, which also limits how much data a
    skewed key can send to one task per batch.
    """

    interval: str | None = None
    batch_bytes: int = 32 * 1024**3


AVAILABLE_NOW = Pace()


def start(
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    trigger_config: Pace,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each batch's new or updated rows and its id.

    A batch is replayed if the stream stops before Spark commits it, so ``write_batch`` must be
    idempotent. For a stateful stream it must also consume the whole batch exactly once, since that
    is what commits the state.

    Each state partition costs a commit and a file per batch. Their number defaults to the session's
    shuffle partitions; a stream whose state stays small can override it with ``state_partitions``.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", (warehouse.root / "streams" / name).path)
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    with _start_lock, _state_settings(stream_df.sparkSession, state_partitions):
        return writer.start()


@contextmanager
def _state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily set the state store config that a query copies from the session at startup."""
    settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_DEFAULTS.items()
    }
    if partitions is not None:
        settings[_SHUFFLE_PARTITIONS_KEY] = str(partitions)
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
