"""Skew-safe joins to dimensions of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    create_map,
    equal_null,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    try_element_at,
    when,
    xxhash64,
)

from desklens.sources.sizes import MEGABYTE, input_bytes

# A dimension is broadcast only if its source tables do not exceed this size.
BROADCAST_BYTES = 16 * MEGABYTE

# Minimum share of rows for a key to be salted. AQE's skew join handles milder skew.
_HOT_SHARE = 0.01

# Size of the top-k sketch, chosen to keep the estimation error within half of _HOT_SHARE.
_TRACKED_KEYS = 750

# Salts hash to arbitrary partitions, so use several small salts per task to balance the load.
_SALTS_PER_TASK = 8

# Bloom filter size in 64-bit words, and the number of bits each key sets within a single word.
_FILTER_WORDS, _BITS_PER_KEY = 2**19, 3

_KEY = "_dimension_key"
_SALT = "_salt"
_COPY = "_copy"
_WORD, _BITS = "_word", "_bits"


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Add a broadcast hint if the source tables are small; otherwise let Spark shuffle.

    Use only for DataFrames that are not much larger than their sources. Spark's own size estimate
    is unsuitable because it multiplies the sizes of joined tables.
    """
    return broadcast(dimension) if is_broadcastable(dimension) else dimension


def skew_safe_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "left",
    where: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``dimension`` on ``key`` and ``where``, avoiding skew from hot keys.

    A small dimension is broadcast. Otherwise, null and hot keys are salted with a hash of
    ``spread_by``, which is deterministic across task retries. Each hot key gets salts in proportion
    to its frequency, and only its dimension rows are replicated. Detecting hot keys scans the key
    column of ``rows`` once, or of ``keys_from``, a cheaper source with a similar key distribution.
    The frequency estimates affect only partitioning, never the result.
    """
    right = dimension.withColumnRenamed(key, _KEY)
    conditions = [col(key) == col(_KEY), *([] if where is None else [where])]
    if is_broadcastable(dimension):
        return rows.join(broadcast(right), conditions, how).drop(_KEY)

    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = _hot_shares(rows if keys_from is None else keys_from, key)
    salts = {
        value: math.ceil(share * partitions * _SALTS_PER_TASK)
        for value, share in shares
    }

    def num_salts(column: str) -> Column:
        salt_map = create_map(*map(lit, chain(*salts.items())))
        return coalesce(try_element_at(salt_map, column), lit(1)) if salts else lit(1)

    row_hash = F.hash(spread_by)
    salt = when(isnull(key), row_hash).otherwise(pmod(row_hash, num_salts(key)))
    replicated = right.withColumn(_COPY, explode(sequence(lit(0), num_salts(_KEY) - 1)))
    return (
        rows.withColumn(_SALT, salt)
        .join(replicated, [*conditions, col(_SALT) == col(_COPY)], how)
        .drop(_KEY, _SALT, _COPY)
    )


def anti_join(rows: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose ``key`` is not in ``right``, using null-safe equality.

    Key types must match on both sides. If ``right`` is large, a Bloom filter of bounded size is
    broadcast instead. Definite non-matches skip the shuffle; the rest go through an exact join.
    """
    keys = right.select(*(col(name).alias(f"{_KEY}_{name}") for name in key))
    conditions = [
        equal_null(name, right_name) for name, right_name in zip(key, keys.columns)
    ]
    if is_broadcastable(right):
        return rows.join(broadcast(keys), conditions, "anti")

    key_hash, mask = xxhash64(*key), lit(0)
    for i in range(1, _BITS_PER_KEY + 1):
        bit_index = pmod(shiftright(key_hash, 64 - 6 * i), lit(64)).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    bloom_filter = right.groupBy(word_index.alias(_WORD)).agg(bit_or(mask).alias(_BITS))
    probed = rows.join(broadcast(bloom_filter), word_index == col(_WORD), "left")
    may_match = col(_BITS).bitwiseAND(mask).eqNullSafe(mask)
    unmatched = (
        probed.filter(may_match).drop(_WORD, _BITS).join(keys, conditions, "anti")
    )
    return probed.filter(~may_match).drop(_WORD, _BITS).unionByName(unmatched)


def is_broadcastable(dimension: DataFrame) -> bool:
    """Return whether ``dimension`` is small enough to broadcast, avoiding a shuffle join."""
    return input_bytes(dimension) <= BROADCAST_BYTES


def _hot_shares(rows: DataFrame, column: str) -> list[tuple[object, float]]:
    """Return (value, estimated share) for values in at least ``_HOT_SHARE`` of the rows."""
    sizes = lit(round(1 / _HOT_SHARE)), lit(_TRACKED_KEYS)
    counts, total = rows.agg(
        call_function("approx_top_k", column, *sizes), F.count("*")
    ).first()
    shares = ((value, count / total) for value, count in counts if value is not None)
    return [(value, share) for value, share in shares if share >= _HOT_SHARE]
