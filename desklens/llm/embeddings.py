"""Near-duplicate embeddings via hyperplane LSH, exact cosine similarity and connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    size,
)

from desklens.llm.components import connected_components, find_local_roots
from desklens.llm.corpus import KEY_TYPE, id_from_key, row_key
from desklens.llm.groups import (
    all_salts,
    deterministic_salt,
    with_group_aggregates,
    explode_repeats,
)
from desklens.llm.tasks import Columns, map_batches, map_groups, store

CELL_VECTORS = 512

_BUCKET_VECTORS = 128
_HASH_BITS_RANGE = range(6, 31)


@dataclass(frozen=True)
class HyperplaneLsh:
    """Locality-sensitive hashing with ``tables`` hash tables of ``bits`` random hyperplanes each."""

    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss_rate: float
    ) -> HyperplaneLsh:
        """Choose enough bits to keep buckets small and enough tables to keep recall at any size."""
        target_bits = math.ceil(math.log2(max(num_vectors, 1) / _BUCKET_VECTORS))
        bits = min(max(target_bits, _HASH_BITS_RANGE[0]), _HASH_BITS_RANGE[-1])
        table_miss_rate = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            bits,
            math.ceil(math.log(miss_rate, table_miss_rate)) if table_miss_rate else 1,
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each hash table."""
        shape = (vectors.shape[1], self.tables * self.bits)
        sign_bits = (
            vectors @ np.random.default_rng(self.seed).standard_normal(shape) > 0
        )
        return sign_bits.reshape(-1, self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 1e-5,
    cell_vectors: int = CELL_VECTORS,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of directly linked rows) and ``component_id`` (the
    smallest id in the connected component) for every row. Similarities are computed in double
    precision, so there are no false positives. A pair at the threshold is missed with probability
    ``miss_rate``, and more similar pairs far less often.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows count as
    linked to each other, null ids sort last, and empty input gives empty output. ``cell_vectors``
    only affects performance.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
    rows = embeddings.select(
        row_key(col("vec_id"), col("embedding"), col("label")).alias("key"),
        col("label").cast("string").alias("label"),
        col("embedding").alias("vector"),
    )
    nodes = store(
        with_group_aggregates(
            rows.filter(_is_valid_embedding())
            .groupBy(rows.columns)
            .agg(count("*").alias("repeats")),
            ["label", "vector"],
            ["key"],
            node=F.min("key"),
            copies=F.sum("repeats"),
        )
    )
    distinct = nodes.filter("key = node").select("node", "copies", "label", "vector")
    max_per_label = (
        distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    hashed = store(
        _with_hash_codes(
            distinct, HyperplaneLsh.sized_for(max_per_label, threshold, miss_rate)
        )
    )
    matches = store(_compare_in_buckets(hashed, threshold, cell_vectors))

    link_counts = matches.groupBy(col("node").alias("key")).agg(
        F.sum("links").alias("links")
    )
    roots = connected_components(matches.select("node", "root")).toDF("key", "root")
    linked = with_group_aggregates(
        nodes.join(link_counts, "key", "left").join(roots, "key", "left"),
        ["node"],
        ["key"],
        n_links=F.max(coalesce("links", lit(0)) + col("copies") - 1),
        component=F.min(coalesce("root", "node")),
    ).select("key", "repeats", "n_links", "component")
    invalid = rows.filter(~_is_valid_embedding()).select(
        "key", lit(0), col("key").alias("component")
    )
    return (
        explode_repeats(linked, "key")
        .select("key", "n_links", "component")
        .union(invalid)
        .select(
            id_from_key(col("key")).alias("vec_id"),
            "n_links",
            id_from_key(col("component")).alias("component_id"),
        )
    )


def _is_valid_embedding() -> Column:
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("vector", lambda value: value != 0)
    return coalesce(col("label").isNotNull() & is_finite & is_nonzero, lit(False))


def _rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Scale equal-length vectors by powers of two to avoid overflow or underflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _with_hash_codes(nodes: DataFrame, lsh: HyperplaneLsh) -> DataFrame:
    def add_codes(batch: pa.RecordBatch) -> Iterator[Columns]:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            codes = lsh.codes(_rescale_vectors(rows["vector"])).astype(np.int32)
            yield dict(zip(rows.column_names, rows.columns), codes=list(codes))

    schema = ", ".join(f"{name} {dtype}" for name, dtype in nodes.dtypes)
    return map_batches(nodes, add_codes, f"{schema}, codes array<int>")


def _compare_in_buckets(
    hashed: DataFrame, threshold: float, cell_vectors: int
) -> DataFrame:
    """Return a partial ``links`` count and a local ``root`` for each matched ``node`` in each tile.

    Each bucket is salted into cells, and each pair of cells forms a tile computed with one matrix
    product, which spreads a skewed bucket across many tasks. Matching pairs are counted within the
    tile and never emitted.
    """
    bucket = ["label", "length", "table", "code"]
    entries = hashed.select(
        "node",
        "label",
        size("vector").alias("length"),
        posexplode("codes").alias(*bucket[2:]),
    )
    num_cells = ceil(col("size") / cell_vectors)
    tiles = (
        with_group_aggregates(entries, bucket, ["node"], size=count("*"))
        .filter("size > 1")
        .join(hashed.drop("label"), "node")
        .withColumn("cell", deterministic_salt(num_cells, "node"))
        .withColumn("facing", explode(all_salts(num_cells)))
        .withColumns(
            {"low": least("cell", "facing"), "high": greatest("cell", "facing")}
        )
        .drop("size", "facing")
    )
    compare_fn = partial(_compare_tiles, threshold=threshold)
    schema = f"node {KEY_TYPE}, links long, root {KEY_TYPE}"
    return map_groups(
        tiles, [*bucket, "low", "high"], compare_fn, schema, order_by=["node"]
    )


def _compare_tiles(
    batch: pa.RecordBatch, tiles: list[slice], threshold: float
) -> Iterator[Columns]:
    table, cell, low, high, copies = (
        batch[name].to_numpy() for name in ("table", "cell", "low", "high", "copies")
    )
    all_codes = batch["codes"].flatten().to_numpy().reshape(len(batch), -1)
    link_counts = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for tile in tiles:
        vectors = _rescale_vectors(batch["vector"][tile])
        codes = all_codes[tile]
        left, right = (np.flatnonzero(cell[tile] == side[tile]) for side in (low, high))
        norms = np.linalg.norm(vectors, axis=1)
        similarities = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        )
        is_match = similarities >= threshold
        if low[tile.start] == high[tile.start]:
            is_match = np.triu(is_match, 1)
        if not is_match.any():
            continue
        # Count each pair only in the first hash table where it collides.
        for prev_codes in codes.T[: table[tile.start]]:
            is_match &= prev_codes[left, None] != prev_codes[right]
        adjacency = np.zeros((len(vectors), len(vectors)), bool)
        adjacency[np.ix_(left, right)] = is_match
        adjacency |= adjacency.T
        link_counts[tile] = adjacency @ copies[tile]
        roots[tile] = tile.start + _find_component_roots(adjacency)
    linked = np.flatnonzero(link_counts)
    nodes = batch["node"]
    yield {
        "node": nodes.take(linked),
        "links": link_counts[linked],
        "root": nodes.take(roots[linked]),
    }


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    nodes = np.flatnonzero(adjacency.any(axis=1))
    return find_local_roots(
        np.arange(len(adjacency)), nodes, lambda node, others: adjacency[node, others]
    )
