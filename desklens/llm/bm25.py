"""BM25 over token ids: per-shard term weights and batched query scoring of document blocks."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard

from desklens.llm.arrays import sizes_to_offsets, concat_ranges, find_run_bounds

# Standard BM25 parameters k1 and b.
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
# A term is common in a block if it occurs in more than this fraction of the block's documents.
_COMMON_TERM_FRACTION = 1 / 32
# A block's rare term is frequent in a query group if more than this fraction of queries contain it.
_FREQUENT_TERM_FRACTION = 1 / 16
_MATCH_BATCH_SIZE = 2**17
_FLOAT32_EPS = float(np.finfo(np.float32).eps)
_CLUSTERS = 32
_CLUSTER_STEPS = 6
_FITTED_DOCUMENTS = 1000
_SKETCH_WIDTH = 1024
# Drop clusters above this cosine similarity to a larger one, or below this fraction of the largest.
_SAME_CLUSTER, _SMALL_CLUSTER = 0.8, 1 / 32
_OUTLIER_FRACTION = 1 / 8


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide BM25 statistics that keep scores consistent across shards."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, num_docs: int, num_tokens: int
    ) -> CorpusStatistics:
        """Build the statistics from per-term document frequencies and corpus totals."""
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), num_tokens / max(num_docs, 1))


def count_terms(
    documents: list[np.ndarray], vocabulary: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of document index, term and count, sorted by document and term."""
    key_dtype = np.promote_types(
        np.min_scalar_type(len(documents) * vocabulary), np.uint32
    )
    key_offsets = np.arange(len(documents), dtype=key_dtype) * key_dtype.type(
        vocabulary
    )
    keys = np.repeat(key_offsets, [len(ids) for ids in documents]) + np.concatenate(
        documents
    )
    keys.sort()
    bounds = find_run_bounds(keys)
    return *np.divmod(keys[bounds[:-1]], key_dtype.type(vocabulary)), np.diff(bounds)


class Bm25Index:
    """Forward index of a shard: each document's distinct ``terms``, ``counts`` and ``weights``."""

    def __init__(self, documents: list[np.ndarray], corpus: CorpusStatistics) -> None:
        self._idf = corpus.idf
        doc_indices, terms, counts = count_terms(documents, len(corpus.idf))
        lengths = (
            np.array([len(ids) for ids in documents], np.float32) / corpus.mean_length
        )
        self.damping = _SATURATION * (1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * lengths)
        weights = _weights(
            corpus.idf.take(terms), counts, self.damping.take(doc_indices)
        )
        spans = list(
            pairwise(
                np.searchsorted(doc_indices, np.arange(len(documents) + 1)).tolist()
            )
        )
        self.terms, self.counts, self.weights = (
            [values[start:end] for start, end in spans]
            for values in (
                terms.astype(documents[0].dtype),
                counts.astype(np.uint32),
                weights,
            )
        )

    def scores(self, doc_index: int) -> np.ndarray:
        """Score every document, using the distinct terms of document ``doc_index`` as the query."""
        queries = QueryBatch([self.terms[doc_index]], len(self._idf))
        query_indices = np.arange(1)
        block = ScoringBlock.of(self.terms, self.counts, self.damping, self._idf)
        weights, rare = block.weights(np.ones(len(self.terms), bool))
        scores = queries.holds(block.common, query_indices) @ weights.T
        Postings(*rare).add_to(scores, queries, query_indices)
        return scores[0]


class QueryBatch:
    """Inverted index of queries (sets of distinct terms), built once and reused across documents.

    Any ``groups`` assignment gives valid score upper bounds; grouping similar queries tightens them.
    """

    def __init__(
        self, queries: list[np.ndarray], vocabulary: int, groups: np.ndarray | int = 0
    ) -> None:
        lengths = np.array([len(query) for query in queries])
        terms = np.concatenate(queries)
        query_indices = _owners(lengths)
        self.count = len(queries)
        self._sizes = np.bincount(terms, minlength=vocabulary)
        self._starts = sizes_to_offsets(self._sizes)
        self._posted = query_indices.take(np.argsort(terms, kind="stable"))
        # Terms that appear in no query all map to row 0.
        self._rows = np.cumsum(self._sizes > 0) * (self._sizes > 0)
        rows = self._rows.take(terms)
        self._holds = np.zeros((self._rows.max() + 1, self.count), bool)
        self._holds.put(rows * self.count + query_indices, True)

        self._groups = np.full(self.count, groups)
        self._has_terms = lengths > 0
        self._firsts = sizes_to_offsets(lengths)[:-1][self._has_terms]
        self._entries = np.repeat(self._groups * len(self._holds), lengths) + rows
        group_sizes = np.bincount(self._groups).clip(min=1)[:, None]
        query_counts = np.bincount(
            self._entries, minlength=len(group_sizes) * len(self._holds)
        )
        self._shares = query_counts.reshape(len(group_sizes), -1) / group_sizes
        self._margin = 1 + 2 * len(self._holds) * _FLOAT32_EPS

    def ceilings(
        self, terms: np.ndarray, weights: np.ndarray, rare: Postings
    ) -> np.ndarray:
        """Return each query's score upper bound over a set of documents, allowing for rounding.

        The documents are given by their ``weights`` for ``terms`` and their ``rare`` postings. A
        term that is frequent in a group is assumed to occur in all of the group's queries. Any
        other term is assumed to have its maximum weight in every document.
        """
        rows = self._rows.take(terms)
        max_weights = weights.max(axis=0)
        is_frequent = self._shares[:, rows] * max_weights > weights.mean(axis=0)
        group_scores = is_frequent.astype(np.float32) @ weights.T
        term_bounds = np.zeros(self._shares.shape, np.float32)
        term_bounds[:, rows] = max_weights * ~is_frequent

        rows = self._rows.take(rare.terms)
        is_frequent = self._shares[:, rows] > _FREQUENT_TERM_FRACTION
        group_scores += [rare.sums(term_mask) for term_mask in is_frequent]
        term_bounds[:, rows] += rare.peaks * ~is_frequent
        bounds = group_scores.max(axis=1)[self._groups]
        bounds[self._has_terms] += np.add.reduceat(
            term_bounds.take(self._entries), self._firsts
        )
        return bounds * self._margin

    def holds(self, terms: np.ndarray, query_indices: np.ndarray) -> np.ndarray:
        """Return a 0/1 indicator matrix with a row per selected query and a column per term."""
        return (
            self._holds[self._rows.take(terms)]
            .take(query_indices, axis=1)
            .astype(np.float32)
            .T
        )

    def holders(
        self, terms: np.ndarray, query_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's queries as positions in ``query_indices``, with per-term offsets."""
        positions = np.full(self.count, -1)
        positions[query_indices] = np.arange(len(query_indices))
        sizes = self._sizes.take(terms)
        matches = positions.take(
            self._posted.take(concat_ranges(self._starts.take(terms), sizes))
        )
        selected = np.flatnonzero(matches >= 0)
        return matches.take(selected), np.searchsorted(
            selected, sizes_to_offsets(sizes)
        )


@dataclass(frozen=True)
class ScoringBlock:
    """Hybrid dense/sparse document layout that makes scoring fast without pruning any terms.

    The ``counts`` of the ``common`` terms form a dense matrix with one row per document, so a single
    matrix product scores many queries. Remaining entries are stored per document as rare terms.
    """

    common: np.ndarray
    idf: np.ndarray
    damping: np.ndarray
    counts: np.ndarray
    rare_sizes: np.ndarray
    rare_terms: np.ndarray
    rare_weights: np.ndarray

    @classmethod
    def of(
        cls,
        terms: Sequence[np.ndarray],
        counts: Sequence[np.ndarray],
        damping: Sequence[float],
        idf: np.ndarray,
    ) -> ScoringBlock:
        """Build a block from each document's distinct terms, counts and length normalization."""
        doc_indices, damping = _owners([len(doc) for doc in terms]), np.array(
            damping, np.float32
        )
        terms, counts = np.concatenate(terms), np.concatenate(counts)
        is_common = np.bincount(terms) > _COMMON_TERM_FRACTION * len(damping)
        common = np.flatnonzero(is_common).astype(terms.dtype)
        is_dense = is_common.take(terms) & (counts <= np.iinfo(np.uint8).max)
        flat_indices = doc_indices * len(common) + (np.cumsum(is_common) - 1).take(
            terms
        )
        matrix = np.zeros((len(damping), len(common)), np.uint8)
        matrix.put(flat_indices[is_dense], counts[is_dense])
        doc_indices, terms, counts = (
            values[~is_dense] for values in (doc_indices, terms, counts)
        )
        sizes = np.bincount(doc_indices, minlength=len(damping)).astype(np.int32)
        weights = _weights(idf[terms], counts, damping[doc_indices])
        return cls(common, idf[common], damping, matrix, sizes, terms, weights)

    @classmethod
    def from_bytes(cls, fields: Mapping[str, bytes], dtype: np.dtype) -> ScoringBlock:
        """Deserialize a block from per-field bytes, reading term ids as ``dtype``."""
        dtypes = {
            "common": dtype,
            "counts": np.uint8,
            "rare_sizes": np.int32,
            "rare_terms": dtype,
        }
        raw = {**fields, "counts": zstandard.decompress(fields["counts"])}
        return cls(
            **{
                name: np.frombuffer(raw[name], dtypes.get(name, np.float32))
                for name in raw
            }
        )

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each field to bytes, compressing the counts because they are mostly zero."""
        raw = {name: values.tobytes() for name, values in vars(self).items()}
        return raw | {"counts": zstandard.compress(raw["counts"], 1)}

    def weights(self, wanted: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return the dense weights and rare-term entries of documents in the ``wanted`` mask."""
        counts = self.counts.reshape(len(wanted), -1)
        rare_mask = np.repeat(wanted, self.rare_sizes)
        rare = (
            self.rare_sizes[wanted],
            self.rare_terms[rare_mask],
            self.rare_weights[rare_mask],
        )
        return _weights(self.idf, counts[wanted], self.damping[wanted, None]), rare


class Postings:
    """Posting lists built from flat ``terms`` and ``weights``, split by per-document ``sizes``."""

    def __init__(
        self, sizes: Sequence[int], terms: np.ndarray, weights: np.ndarray
    ) -> None:
        order = np.argsort(terms, kind="stable")
        starts = find_run_bounds(terms.take(order))
        self.terms = terms[order[starts[:-1]]]
        self._sizes = np.diff(starts)
        self._owners = _owners(sizes).take(order)
        self._weights = weights.take(order)
        self.peaks = np.maximum.reduceat(self._weights, starts[:-1])
        self._count = len(sizes)

    def sums(self, term_mask: np.ndarray) -> np.ndarray:
        """Sum each document's weights over the ``terms`` selected by ``term_mask``."""
        weights = self._weights * np.repeat(term_mask, self._sizes)
        return np.bincount(self._owners, weights, self._count)

    def add_to(
        self, scores: np.ndarray, queries: QueryBatch, query_indices: np.ndarray
    ) -> None:
        """Add the weights of matching terms to each selected query's row of ``scores`` in place."""
        query_positions, offsets = queries.holders(self.terms, query_indices)
        row_offsets = query_positions * scores.shape[1]
        starts, counts = (
            np.repeat(arr, self._sizes) for arr in (offsets[:-1], np.diff(offsets))
        )
        for start, end in pairwise(
            find_run_bounds(sizes_to_offsets(counts)[:-1] // _MATCH_BATCH_SIZE)
        ):
            sizes = counts[start:end]
            flat_indices = row_offsets.take(concat_ranges(starts[start:end], sizes))
            flat_indices += np.repeat(self._owners[start:end], sizes)
            np.add.at(
                scores.reshape(-1),
                flat_indices,
                np.repeat(self._weights[start:end], sizes),
            )


def score_ceiling(weights: np.ndarray) -> float:
    """Return an upper bound on a document's score for any query, allowing for rounding."""
    return weights.sum(dtype=np.float64) * (1 + len(weights) * _FLOAT32_EPS)


def batch_similar_documents(
    documents: list[np.ndarray], ranks: np.ndarray, most: int
) -> list[np.ndarray]:
    """Split document indices into batches of up to ``most`` with similar terms and ranks.

    A single-language batch has far fewer common terms than a mixed one, so it is cheaper to score.
    Batches are formed within the clusters from ``cluster_by_terms``. Outliers, the documents with
    the most rare terms in a cluster, are batched separately because a single one would loosen the
    score upper bounds of its whole batch.
    """
    if len(documents) <= most:
        return [np.arange(len(documents))]
    clusters = cluster_by_terms(documents)
    for cluster in np.unique(clusters):
        members = np.flatnonzero(clusters == cluster)
        num_rare = _count_rare_terms([documents[member] for member in members])
        clusters[
            members[num_rare > np.quantile(num_rare, 1 - _OUTLIER_FRACTION)]
        ] += _CLUSTERS
    order = np.lexsort((ranks, clusters))
    return [
        batch
        for start, end in pairwise(find_run_bounds(clusters[order]))
        for batch in np.array_split(order[start:end], -((start - end) // most))
    ]


def cluster_by_terms(documents: list[np.ndarray]) -> np.ndarray:
    """Return k-means cluster labels over hashed terms, fitting on at most 1,000 documents."""
    sketches = np.zeros((len(documents), _SKETCH_WIDTH), bool)
    for sketch, terms in zip(sketches, documents):
        sketch.put(terms % _SKETCH_WIDTH, True)
    sample_indices = np.random.default_rng(0).permutation(len(documents))[
        :_FITTED_DOCUMENTS
    ]
    sample = sketches[sample_indices].astype(np.float32)
    sample -= sample.mean(axis=1, keepdims=True)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True).clip(min=1)
    centroids = sample[np.arange(_CLUSTERS) * len(sample) // _CLUSTERS]
    for _ in range(_CLUSTER_STEPS):
        labels = (sample @ centroids.T).argmax(axis=1)
        centroids = (labels == np.unique(labels)[:, None]).astype(np.float32) @ sample
        norms = np.linalg.norm(centroids, axis=1).clip(min=_FLOAT32_EPS)
        order = np.argsort(-norms, kind="stable")
        centroids = (centroids / norms[:, None])[
            order[norms[order] >= _SMALL_CLUSTER * norms.max()]
        ]
        centroids = centroids[
            ~np.tril(centroids @ centroids.T > _SAME_CLUSTER, -1).any(axis=1)
        ]
    parts = np.array_split(sketches, math.ceil(len(documents) / _FITTED_DOCUMENTS))
    return np.concatenate(
        [(part.astype(np.float32) @ centroids.T).argmax(axis=1) for part in parts]
    )


def _count_rare_terms(documents: list[np.ndarray]) -> np.ndarray:
    """Count the terms in each document that are rare within ``documents``."""
    terms = np.concatenate(documents)
    offsets = sizes_to_offsets([len(doc) for doc in documents])
    is_rare = np.bincount(terms) <= _COMMON_TERM_FRACTION * len(documents)
    return np.diff(np.searchsorted(np.flatnonzero(is_rare[terms]), offsets))


def _weights(idf: np.ndarray, counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    weights = counts.astype(np.float32)
    denominator = weights + damping
    weights *= idf
    weights *= _SATURATION + 1
    weights /= denominator
    return weights


def _owners(sizes: Sequence[int]) -> np.ndarray:
    return np.repeat(np.arange(len(sizes)), sizes)
