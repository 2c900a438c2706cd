"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

The fingerprint of bytes ``b`` is the sum of ``b[i] * base**i`` modulo a prime, for two bases. Each
chunk contributes its own fingerprint multiplied by ``base`` to the power of its byte offset, so
the chunks of a large document can be hashed on different executors and summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    inline_outer,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    struct,
    substring,
    transform,
)

from desklens.llm.corpus import (
    KEY_TYPE,
    select_distinct_texts,
    id_from_key,
    deduplicate_by_key,
    select_keyed_texts,
)
from desklens.llm.groups import (
    all_salts,
    deterministic_salt,
    with_group_aggregates,
    explode_repeats,
)
from desklens.llm.tasks import Columns, map_batches, store

PRIME = 2**31 - 1
CHUNK_BYTES = 32 * 1024

# Primitive roots modulo PRIME.
_BASES = (742_938_285, 950_706_376)
# Up to this size, the dot product of a chunk's bytes and the base powers fits in 63 bits.
_MAX_CHUNK_BYTES = 2**24
_COMPARISONS_PER_LANE = 256


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = PRIME
) -> DataFrame:
    """Group rows whose texts are identical after ``normalize_whitespace``.

    Returns ``doc_key``, ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size`` and
    ``kept`` for every row. ``kept`` is true for exactly one row per group, even if that row is
    duplicated. Null text equals empty text, a null id is kept only if its group has no other id,
    and empty input gives empty output. Fingerprints only generate candidate groups, so ``modulus``
    and ``chunk_bytes`` affect performance but never the result.
    """
    members = _assign_duplicate_groups(docs, chunk_bytes, modulus)
    with_size = with_group_aggregates(
        members, ["leader"], ["doc_key"], group_size=F.sum("repeats")
    )
    return explode_repeats(with_size, "doc_key").select(
        "doc_key",
        id_from_key(col("doc_key")).alias("doc_id"),
        id_from_key(col("leader")).alias("keep_id"),
        "group_size",
        ((col("doc_key") == col("leader")) & (col("repeat") == 0)).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    return deduplicate_by_key(
        docs,
        _assign_duplicate_groups(docs, CHUNK_BYTES, PRIME).filter("doc_key = leader"),
    )


def compute_fingerprints(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = PRIME
) -> DataFrame:
    """Return ``doc_key``, ``n_bytes``, ``fingerprint`` and ``repeats`` for each normalized text."""
    if not (0 < chunk_bytes <= _MAX_CHUNK_BYTES and 0 < modulus <= PRIME):
        raise ValueError(
            f"chunk_bytes must be 1 to {_MAX_CHUNK_BYTES} and modulus 1 to {PRIME}"
        )
    texts = select_keyed_texts(docs).drop("doc_id")
    is_long = octet_length("text") > chunk_bytes
    local_chunks = _split_into_chunks(texts.filter(~is_long), chunk_bytes)
    shuffled_chunks = _split_into_chunks(
        texts.filter(is_long), chunk_bytes
    ).repartition("doc_key", "start")
    partial_hashes = map_batches(
        local_chunks.union(shuffled_chunks),
        partial(_hash_chunks, chunk_bytes=chunk_bytes, modulus=modulus),
        f"doc_key {KEY_TYPE}, n_bytes long, start long, high long, low long",
    )
    high, low = (F.sum(name) % modulus for name in ("high", "low"))
    return (
        partial_hashes.groupBy("doc_key", "n_bytes", "start", "high", "low")
        .agg(F.count("*").alias("repeats"))
        .groupBy("doc_key", "n_bytes")
        .agg(
            (high * modulus + low).alias("fingerprint"),
            F.max("repeats").alias("repeats"),
        )
    )


def _assign_duplicate_groups(
    docs: DataFrame, chunk_bytes: int, modulus: int
) -> DataFrame:
    """Return each ``doc_key`` with ``repeats`` and ``leader``, the smallest key with equal text."""
    texts = select_distinct_texts(docs)
    unresolved = store(compute_fingerprints(docs, chunk_bytes, modulus))
    resolved = []
    while True:
        compared = _compare_with_leaders(unresolved, texts, chunk_bytes)
        resolved.append(compared.filter("equal"))
        # Texts that differ from their leader are hash collisions; regroup them in the next pass.
        unresolved = compared.filter("NOT equal").select(*unresolved.columns)
        if unresolved.isEmpty():
            return reduce(DataFrame.union, resolved).select(
                "doc_key", "leader", "repeats"
            )


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into ``n_bytes``, ``start`` and ``chunk``. Empty text yields one chunk."""
    other_cols = [name for name in texts.columns if name != "text"]
    encoded = texts.select(
        *other_cols, normalize_whitespace(col("text")).cast("binary").alias("bytes")
    )
    size = length("bytes")
    starts = sequence(lit(0), greatest(size - 1, lit(0)), lit(chunk_bytes))

    def slice_chunk(start: Column) -> Column:
        chunk = substring("bytes", start + 1, lit(chunk_bytes))
        return struct(size.alias("n_bytes"), start.alias("start"), chunk.alias("chunk"))

    return encoded.select(*other_cols, inline_outer(transform(starts, slice_chunk)))


@cache
def _modular_powers(count: int, modulus: int) -> np.ndarray:
    powers = np.ones((len(_BASES), 1), np.int64)
    while powers.shape[1] < count:
        shift = np.array([[pow(base, powers.shape[1], modulus)] for base in _BASES])
        powers = np.hstack([powers, powers * shift % modulus])
    return powers


def _hash_chunks(
    batch: pa.RecordBatch, chunk_bytes: int, modulus: int
) -> Iterator[Columns]:
    powers = _modular_powers(chunk_bytes, modulus)
    chunks = (np.frombuffer(chunk.as_buffer(), np.uint8) for chunk in batch["chunk"])
    hashes = np.array([powers[:, : len(chunk)] @ chunk for chunk in chunks]) % modulus
    starts, inverse = np.unique(batch["start"].to_numpy(), return_inverse=True)
    shifts = np.array(
        [[pow(base, start, modulus) for base in _BASES] for start in starts.tolist()]
    )
    high, low = (hashes * shifts[inverse] % modulus).T
    other_cols = {name: batch[name] for name in ("doc_key", "n_bytes", "start")}
    yield other_cols | {"high": high, "low": low}


def _compare_with_leaders(
    fingerprints: DataFrame, texts: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Add ``leader`` (the smallest key per fingerprint) and ``equal`` (whether the texts match).

    Each chunk is joined to the leader's chunk at the same offset. Large groups are salted to avoid
    skew, with the leader's chunks replicated for each salt value (the ``lane`` column).
    """
    with_leaders = store(
        with_group_aggregates(
            fingerprints,
            ["n_bytes", "fingerprint"],
            ["doc_key"],
            leader=F.min("doc_key"),
            members=F.count("*"),
        )
    )
    candidates = with_leaders.filter("members > 1").select(
        "doc_key", "leader", "members"
    )
    chunks = store(_split_into_chunks(candidates.join(texts, "doc_key"), chunk_bytes))

    num_salts = ceil(col("members") / _COMPARISONS_PER_LANE)
    is_leader = col("doc_key") == col("leader")
    leader_chunks = (
        chunks.filter(is_leader)
        .dropDuplicates(["leader", "start"])
        .withColumn("lane", explode(all_salts(num_salts)))
        .select("leader", "start", "lane", col("chunk").alias("original"))
    )
    mismatches = (
        chunks.filter(~is_leader)
        .withColumn("lane", deterministic_salt(num_salts, "doc_key"))
        .join(leader_chunks, ["leader", "start", "lane"])
        .filter(col("chunk") != col("original"))
        .select("doc_key", lit(False).alias("equal"))
        .distinct()
    )
    return with_leaders.join(store(mismatches), "doc_key", "left").fillna(
        {"equal": True}
    )
