"""Near-duplicate detection with MinHash LSH, exact verification and connected components.

Documents whose signatures match on an entire band share a bucket. Those whose full signatures are
also similar enough are merged into candidate clusters. Only then are the texts shuffled, once per
document rather than once per band, and the links within each cluster are confirmed on full shingle
sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    substring,
    xxhash64,
)

from desklens.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_run_bounds,
    rolling_hash,
    hash_words,
)
from desklens.llm.components import LinkPredicate, connected_components
from desklens.llm.corpus import (
    KEY_TYPE,
    select_distinct_texts,
    id_from_key,
    deduplicate_by_key,
    select_keyed_texts,
)
from desklens.llm.groups import all_salts, with_group_aggregates, explode_repeats
from desklens.llm.linking import CELL_BYTES, build_spanning_edges
from desklens.llm.tasks import Columns, map_batches, store

# Probability that signature verification rejects a pair that is exactly at the threshold.
_VERIFICATION_MISS_RATE = 1e-7
_SHINGLE_BATCH_SIZE = 256
_SMALL_CELL_SIZE = 16


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection parameters, with methods to compute and compare signatures.

    With the defaults, banding misses 3 in a million pairs that are exactly at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be at least 1, and the threshold above 0 and at most 1"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return a text's distinct shingles as 64-bit hashes.

        A text with fewer than ``shingle_words`` words forms a single shingle.
        """
        word_hashes = hash_words(text.lower().split())
        hashes = np.sort(
            rolling_hash(word_hashes, min(self.shingle_words, len(word_hashes)))
        )
        return hashes[find_run_bounds(hashes)[:-1]]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the low 16 bits of the minimum under each multiply-add-shift hash function."""
        multipliers, addends = self._hash_functions
        keys = shingles[:, None] >> np.uint64(32)
        min_hashes = np.full(len(addends), np.iinfo(np.uint64).max)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hashes = keys[start : start + _SHINGLE_BATCH_SIZE] * multipliers
            hashes += addends
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return (min_hashes >> np.uint64(32)).astype(np.uint16)

    def compare_signatures(
        self, signatures: list[bytes]
    ) -> tuple[np.ndarray, LinkPredicate]:
        """Link signatures that match in enough positions for their sets to be near duplicates."""
        matrix = np.frombuffer(b"".join(signatures), np.uint16).reshape(
            len(signatures), -1
        )
        min_matches = self._least_agreement
        eligible = np.ones(len(matrix), bool)
        if len(matrix) > _SMALL_CELL_SIZE:
            eligible = (
                sum(np.bincount(column)[column] > 1 for column in matrix.T)
                >= min_matches
            )
        return (
            eligible,
            lambda node, candidates: (matrix[candidates] == matrix[node]).sum(axis=1)
            >= min_matches,
        )

    def compare_texts(self, texts: list[bytes]) -> tuple[np.ndarray, LinkPredicate]:
        """Link texts whose shingle sets have a Jaccard similarity of at least the threshold."""
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, ids, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = counts[ids] > 1
        ids, offsets = (
            ids[is_shared],
            sizes_to_offsets(is_shared)[sizes_to_offsets(sizes)],
        )
        num_shared = np.diff(offsets)
        numerator, denominator = self._ratio

        def is_linked(node: int, candidates: np.ndarray) -> np.ndarray:
            has_shingle = np.zeros(len(counts), bool)
            has_shingle[ids[offsets[node] : offsets[node + 1]]] = True
            hits = has_shingle[
                ids[concat_ranges(offsets[candidates], num_shared[candidates])]
            ]
            overlap = np.add.reduceat(
                hits, sizes_to_offsets(num_shared[candidates])[:-1], dtype=np.int64
            )
            return denominator * overlap >= numerator * (
                sizes[node] + sizes[candidates] - overlap
            )

        return denominator * num_shared >= numerator * sizes, is_linked

    @cached_property
    def _hash_functions(self) -> np.ndarray:
        shape = (2, self.bands * self.band_rows)
        return np.random.default_rng(self.seed).integers(
            2**64, size=shape, dtype=np.uint64
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    @cached_property
    def _least_agreement(self) -> int:
        n, p = self.bands * self.band_rows, self.threshold
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(
            miss_rate <= _VERIFICATION_MISS_RATE
            for miss_rate in accumulate(binomial_pmf)
        )


def find_near_duplicates(
    docs_df: DataFrame, minhash: MinHash = MinHash(), cell_bytes: int = CELL_BYTES
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the
    Jaccard similarity of their shingle sets is at least the threshold. For every row, returns
    ``doc_key``, ``doc_id``, ``n_shingles``, ``component`` (the cluster's smallest key) and
    ``component_id`` (that key's document id).

    A text that is null or has no words is never linked, and long texts are never truncated.
    Duplicate rows get the same result, rows that only share an id are separate documents, and null
    ids sort last. Empty input produces empty output. ``cell_bytes`` only affects performance.
    """
    return explode_repeats(
        _assign_components(docs_df, minhash, cell_bytes), "doc_key"
    ).select(
        "doc_key",
        id_from_key(col("doc_key")).alias("doc_id"),
        "n_shingles",
        "component",
        id_from_key(col("component")).alias("component_id"),
    )


def drop_near_duplicates(docs_df: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the first row of each ``find_near_duplicates`` cluster, with all columns unchanged."""
    canonical_df = _assign_components(docs_df, minhash, CELL_BYTES).filter(
        "doc_key = component"
    )
    return deduplicate_by_key(docs_df, canonical_df)


def _assign_components(
    docs_df: DataFrame, minhash: MinHash, cell_bytes: int
) -> DataFrame:
    """Return each ``doc_key`` with its ``repeats``, ``n_shingles`` and ``component``."""
    payload = col("text").cast("binary").alias("payload")
    signatures_df = store(
        _compute_signatures(
            select_keyed_texts(docs_df).select("doc_key", payload), minhash
        )
    )
    # Collapse identical shingle sets into one node, so exact duplicates add no work downstream.
    non_empty_df = signatures_df.filter("n_shingles > 0")
    doc_nodes_df = store(
        with_group_aggregates(
            non_empty_df, ["digest"], ["doc_key"], node=F.min("doc_key")
        )
    )
    nodes_df = doc_nodes_df.filter("doc_key = node")

    candidate_edges_df = build_spanning_edges(
        _buckets(nodes_df, minhash),
        nodes_df.select("node", col("signature").alias("payload")),
        minhash.compare_signatures,
        cell_bytes,
    )
    candidate_clusters_df = connected_components(candidate_edges_df).select(
        xxhash64("root").alias("group"), explode(array("node", "root")).alias("node")
    )
    confirmed_edges_df = build_spanning_edges(
        candidate_clusters_df.distinct().join(
            nodes_df.select("node", "n_bytes"), "node"
        ),
        select_distinct_texts(docs_df).select(col("doc_key").alias("node"), payload),
        minhash.compare_texts,
        cell_bytes,
    )

    roots_df = doc_nodes_df.join(
        connected_components(confirmed_edges_df).toDF("doc_key", "root"),
        "doc_key",
        "left",
    )
    min_root = F.min(coalesce("root", "node"))
    clustered_df = with_group_aggregates(
        roots_df, ["node"], ["doc_key"], component=min_root
    )
    empty_docs_df = signatures_df.filter("n_shingles = 0").withColumn(
        "component", col("doc_key")
    )
    result_df = clustered_df.unionByName(empty_docs_df, allowMissingColumns=True)
    return result_df.select("doc_key", "repeats", "n_shingles", "component")


def _compute_signatures(texts_df: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one signature row per key, with the key's input row count in ``repeats``."""

    def compute_features(text: bytes) -> tuple[int, int, bytes, bytes]:
        shingles = minhash.shingles(text)
        signature = minhash.signature(shingles).tobytes()
        return len(text), len(shingles), xxhash.xxh3_128_digest(shingles), signature

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        columns = zip(*(compute_features(text.as_py()) for text in batch["payload"]))
        names = ("n_bytes", "n_shingles", "digest", "signature")
        yield {"doc_key": batch["doc_key"], **dict(zip(names, columns))}

    schema = f"doc_key {KEY_TYPE}, n_bytes long, n_shingles long, digest binary, signature binary"
    signatures_df = map_batches(texts_df, process_batch, schema)
    return signatures_df.groupBy(signatures_df.columns).agg(count("*").alias("repeats"))


def _buckets(nodes_df: DataFrame, minhash: MinHash) -> DataFrame:
    band_bytes = 2 * minhash.band_rows
    band = substring("signature", col("band") * band_bytes + 1, lit(band_bytes))
    return nodes_df.withColumn("band", explode(all_salts(lit(minhash.bands)))).select(
        xxhash64("band", band).alias("group"),
        "node",
        lit(minhash.bands * band_bytes).alias("n_bytes"),
    )
