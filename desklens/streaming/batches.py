"""Helpers for caching a micro-batch and filtering tables to its keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

_MAX_BROADCAST_KEYS = 500_000


@contextmanager
def kept(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch that is read several times, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def make_batch_key_filter(
    batch: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a DataFrame to the batch's keys.

    Unless there are too many, the keys are broadcast to avoid shuffling the DataFrame. Counting
    them consumes the whole batch, which also commits the state of a stateful stream.
    """
    keys_df = batch.select(key).distinct()
    lookup_df = (
        broadcast(keys_df) if keys_df.count() <= _MAX_BROADCAST_KEYS else keys_df
    )
    return lambda df: df.join(lookup_df, key, "semi")
