"""Aggregation and salting helpers for skewed data, where one group may hold many of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_SALT_BUCKETS = 2048
_REPEATS_PER_BATCH = 4096


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add aggregates over ``keys`` to every row, as a skew-tolerant alternative to a window.

    The aggregates are combined map-side and joined back on the keys plus a salt derived from
    ``salt_cols``. They are replicated only to the salts that their group uses, so a small group
    costs nothing extra and a hot key is spread over many tasks. ``df`` is read twice, and its keys
    must not be null.
    """
    salted_df = df.withColumn("_salt", deterministic_salt(_SALT_BUCKETS, *salt_cols))
    aggregated_df = salted_df.groupBy(*keys).agg(
        collect_set("_salt").alias("_salts"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    replicated_df = aggregated_df.select(
        *keys, *aggregates, explode("_salts").alias("_salt")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"]).drop("_salt")


def explode_repeats(df: DataFrame, key: str) -> DataFrame:
    """Replicate each row ``repeats`` times, adding a zero-based ``repeat`` index.

    Copies are generated in batches that are repartitioned across tasks, so no single array or task
    has to hold all the copies for one ``key``.
    """
    last_index = col("repeats") - 1
    batch_starts = sequence(lit(0), last_index, lit(_REPEATS_PER_BATCH))
    indices = sequence(
        "_first", least(col("_first") + _REPEATS_PER_BATCH - 1, last_index)
    )
    # Each batch is a single row here, so without an explicit partition count Spark would coalesce
    # them into one partition.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batches_df = df.withColumn("_first", explode(batch_starts)).repartition(
        num_partitions, key, "_first"
    )
    return batches_df.withColumn("repeat", explode(indices)).drop("_first")


def deterministic_salt(num_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform salt in ``[0, num_buckets)``, stable across task retries."""
    return pmod(xxhash64(*cols), lit(num_buckets)).cast("int")


def all_salts(num_buckets: Column) -> Column:
    """Return an array of every value that ``deterministic_salt`` can produce."""
    return sequence(lit(0), (num_buckets - 1).cast("int"))
