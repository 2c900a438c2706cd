"""Exact BM25 search over a full corpus, with every query sent to every index partition.

The index is stored as precomputed scoring blocks of similar documents. A sample of the documents
is searched first to estimate a per-query threshold (floor) that the top hits are very likely to
meet. Each remaining block is scored only for queries whose threshold is within the block's score
upper bound (ceiling). A query left with too few hits is retried without a threshold, so the sample
affects the cost but never the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, count, desc, floor, inline

from desklens.llm.arrays import sizes_to_offsets, find_run_bounds
from desklens.llm.bm25 import (
    ScoringBlock,
    Bm25Index,
    CorpusStatistics,
    Postings,
    QueryBatch,
    batch_similar_documents,
    score_ceiling,
    cluster_by_terms,
)
from desklens.llm.tasks import (
    Columns,
    collect_as_arrow,
    map_groups,
    map_partitions,
    use_small_batches,
    store,
    disable_compression,
)

# A hit packs the score into the high bits and the inverted document number into the low bits,
# so a larger value ranks higher.
_NUMBER_BITS = 32
_LAST_NUMBER = 2**_NUMBER_BITS - 1
# Summation order varies between blocks, so equal scores can differ by this many float32 ULPs.
_TIE_STEPS = 8
# Consecutive shards per section. A section's documents are grouped into blocks together.
_SECTION_SHARDS = 16
# Small files, each with blocks from across the index, balance the load between search tasks.
_FILE_SHARDS = 18
_BLOCK_DOCUMENTS = 1024
_SAMPLE_SHARE = 1 / 32
_FIELDS = [field.name for field in fields(ScoringBlock)]
_BLOCKS = (
    "is_sample boolean, ceiling double, addresses array<long>, "
    "lengths array<int>, terms array<binary>, "
    + ", ".join(f"{name} binary" for name in _FIELDS)
)
_HITS = "query long, hits binary, lengths binary"

# Hits in descending order, and the token counts of their documents.
_SearchResult = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Neighbours:
    """A seed's token count and its neighbours' document numbers and token counts, in rank order."""

    seed_length: int
    numbers: np.ndarray
    lengths: np.ndarray


class ShardedIndex:
    """A materialized BM25 index over ``ids``.

    Documents are numbered from 0 in ``shard``, ``doc_key`` order.
    """

    def __init__(
        self, sharded_df: DataFrame, corpus: CorpusStatistics, dtype: np.dtype
    ) -> None:
        self._spark = sharded_df.sparkSession
        self._context = sharded_df.sparkSession.sparkContext
        self._dtype = dtype
        self._vocabulary = len(corpus.idf)
        sizes = sharded_df.groupBy("shard").agg(count("*").alias("size")).toArrow()
        self._firsts = sizes_to_offsets(
            np.bincount(sizes["shard"].to_numpy(), sizes["size"].to_numpy())
        )
        self.size = int(self._firsts[-1])
        if self.size > _LAST_NUMBER:
            raise ValueError(f"an index holds {_LAST_NUMBER} documents at most")

        build_blocks = partial(
            _build_index_blocks, corpus=self._context.broadcast(corpus), dtype=dtype
        )
        sections_df = sharded_df.withColumn(
            "section", floor(col("shard") / _SECTION_SHARDS)
        )
        blocks_df = map_groups(
            sections_df, ["section"], build_blocks, _BLOCKS, ["shard", "doc_key"]
        )
        n_cores = self._context.defaultParallelism
        repartitioned_df = blocks_df.repartition(
            n_cores * max(math.ceil(len(sizes) / _FILE_SHARDS / n_cores), 1)
        )
        with use_small_batches(self._spark), disable_compression(self._spark):
            self._blocks = store(repartitioned_df.sortWithinPartitions(desc("ceiling")))
            n_files = max(math.ceil(len(sizes) * _SAMPLE_SHARE / _FILE_SHARDS), 1)
            self._sample = store(
                self._blocks.filter("is_sample").drop("terms").repartition(n_files)
            )

    def locate(self, doc_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's shard and its position within that shard."""
        shards = np.searchsorted(self._firsts, doc_numbers, side="right") - 1
        return shards, doc_numbers - self._firsts[shards]

    def search(
        self, seeds: np.ndarray, unused_mask: np.ndarray, depth: int
    ) -> dict[int, Neighbours]:
        """Return each seed's top ``depth`` documents among those selected by ``unused_mask``.

        Ties are broken by lowest document number. An unused seed can appear in its own results.
        """
        seeds = np.sort(seeds)
        seed_docs = self._documents(seeds)
        queries = unpack_arrays(seed_docs["terms"], self._dtype)
        rank = min(_sample_rank(depth), depth)
        sample_results = self._hits(self._sample, queries, unused_mask, rank)
        floors = np.array(
            [hits[-1] if len(hits) == rank else 0 for hits, _ in sample_results],
            np.int64,
        )
        remaining_df = self._blocks.filter("NOT is_sample")
        groups = cluster_by_terms(queries)
        remaining_results = self._hits(
            remaining_df, queries, unused_mask, depth, floors, groups
        )
        results = [
            _merge_top_hits(*zip(*pair), depth)
            for pair in zip(sample_results, remaining_results)
        ]

        if retry_ids := [
            i for i in np.flatnonzero(floors) if len(results[i][0]) < depth
        ]:
            retry_results = self._hits(
                self._blocks, [queries[i] for i in retry_ids], unused_mask, depth
            )
            for query_id, result in zip(retry_ids, retry_results):
                results[query_id] = result
        return {
            int(seed): Neighbours(length, *_break_ties_by_doc_number(*hits))
            for seed, length, hits in zip(
                seeds, seed_docs["lengths"].to_pylist(), results
            )
        }

    def _hits(
        self,
        blocks_df: DataFrame,
        queries: list[np.ndarray],
        unused_mask: np.ndarray,
        depth: int,
        floors: np.ndarray | int = 0,
        groups: np.ndarray | int = 0,
    ) -> list[_SearchResult]:
        request = self._context.broadcast(
            (queries, np.packbits(unused_mask), self._firsts)
        )
        scan = partial(
            _scan, request=request, depth=depth, floors=floors, groups=groups
        )
        scan = partial(scan, dtype=self._dtype, vocabulary=self._vocabulary)
        coalesced_df = blocks_df.drop("terms").coalesce(
            self._context.defaultParallelism
        )
        hits_df = map_partitions(coalesced_df, scan, _HITS)
        with use_small_batches(self._spark):
            merged = collect_as_arrow(
                map_groups(hits_df, ["query"], partial(_merge, depth=depth), _HITS)
            )
        request.destroy()
        results = dict(
            zip(merged["query"].to_pylist(), zip(*_unpack_hits_and_lengths(merged)))
        )
        empty_result = np.empty(0, np.int64), np.empty(0, np.int32)
        return [results.get(query_id, empty_result) for query_id in range(len(queries))]

    def _documents(self, doc_numbers: np.ndarray) -> pa.Table:
        shards, positions = self.locate(doc_numbers)
        # A SQL string sends the list to the JVM in one call; isin would make one call per value.
        addresses_sql = ",".join(map(str, (shards << _NUMBER_BITS) + positions))
        docs = self._blocks.select(inline(arrays_zip("addresses", "lengths", "terms")))
        return (
            docs.filter(f"addresses IN ({addresses_sql})")
            .toArrow()
            .sort_by("addresses")
        )


class _TopKHits:
    """Collects the top hits at or above each query's threshold.

    A query's threshold is raised when its hits are trimmed to ``depth``.
    """

    def __init__(self, queries: int, floors: np.ndarray | int, depth: int) -> None:
        self._floors = np.full(queries, floors, np.int64)
        self._depth = depth
        self._owner_type = np.min_scalar_type(queries)
        self._owners = [np.empty(0, self._owner_type)]
        self._hits = [np.empty(0, np.int64)]
        self._held = 0

    def least_scores(self) -> np.ndarray:
        """Return each query's minimum score for accepting a new hit."""
        return (self._floors >> _NUMBER_BITS).astype(np.int32).view(np.float32)

    def offer(
        self, query_ids: np.ndarray, scores: np.ndarray, doc_numbers: np.ndarray
    ) -> None:
        """Add qualifying hits from a ``query_ids`` by ``doc_numbers`` score matrix."""
        flat_indices = np.flatnonzero(scores >= self.least_scores()[query_ids, None])
        rows = flat_indices // len(doc_numbers)
        hits = scores.take(flat_indices).view(np.int32).astype(np.int64) << _NUMBER_BITS
        hits |= (_LAST_NUMBER - doc_numbers).take(
            flat_indices - rows * len(doc_numbers)
        )
        hit_query_ids = query_ids.take(rows)
        meets_threshold = hits >= self._floors.take(hit_query_ids)
        self._owners.append(hit_query_ids[meets_threshold].astype(self._owner_type))
        self._hits.append(hits[meets_threshold])
        self._held += len(self._hits[-1])
        if self._held > 2 * self._depth * len(self._floors):
            self.trim()

    def trim(self) -> tuple[np.ndarray, np.ndarray]:
        """Keep each query's top hits and return ``(query_ids, hits)``, sorted by query id."""
        query_ids = np.concatenate(self._owners)
        order = np.argsort(query_ids, kind="stable")
        query_ids = query_ids.take(order)
        hits = np.concatenate(self._hits).take(order)
        for start, end in pairwise(find_run_bounds(query_ids).tolist()):
            if (excess := end - start - self._depth) > 0:
                self._floors[query_ids[start]] = np.partition(hits[start:end], excess)[
                    excess
                ]
        meets_threshold = hits >= self._floors.take(query_ids)
        query_ids = query_ids[meets_threshold]
        hits = hits[meets_threshold]
        self._owners, self._hits, self._held = [query_ids], [hits], len(hits)
        return query_ids, hits


def unpack_arrays(values: pa.Array, dtype: np.dtype) -> list[np.ndarray]:
    """Deserialize each binary value into an array of ``dtype``."""
    return [np.frombuffer(packed, dtype) for packed in values.to_pylist()]


def _build_index_blocks(
    batch: pa.RecordBatch, sections: list[slice], corpus: Broadcast, dtype: np.dtype
) -> Iterator[Columns]:
    """Build the scoring blocks for each section.

    An address packs a document's shard into the high bits and its position within that shard into
    the low bits.
    """
    for section in sections:
        shards = batch["shard"][section].to_numpy()
        ids = batch["ids"][section]
        positions = np.arange(len(shards)) - np.searchsorted(shards, shards)
        lengths, terms, counts, damping, upper_bounds = [], [], [], [], []
        for start, end in pairwise(find_run_bounds(shards)):
            documents = unpack_arrays(ids[start:end], dtype)
            index = Bm25Index(documents, corpus.value)
            lengths += map(len, documents)
            terms += index.terms
            counts += index.counts
            damping += index.damping.tolist()
            upper_bounds += map(score_ceiling, index.weights)
        upper_bounds = np.array(upper_bounds)
        is_sample = np.random.default_rng(shards[0]).random(len(shards)) < _SAMPLE_SHARE
        for doc_indices in _group_into_blocks(terms, upper_bounds, is_sample):
            block_inputs = [
                [values[i] for i in doc_indices] for values in (terms, counts, damping)
            ]
            block = ScoringBlock.of(*block_inputs, corpus.value.idf)
            yield {
                "is_sample": [bool(is_sample[doc_indices[0]])],
                "ceiling": [upper_bounds[doc_indices].max()],
                "addresses": [
                    (shards[doc_indices] << _NUMBER_BITS) + positions[doc_indices]
                ],
                "lengths": [[lengths[i] for i in doc_indices]],
                "terms": [[terms[i].tobytes() for i in doc_indices]],
                **{name: [packed] for name, packed in block.to_bytes().items()},
            }


def _group_into_blocks(
    terms: list[np.ndarray], upper_bounds: np.ndarray, is_sample: np.ndarray
) -> Iterator[np.ndarray]:
    for subset in filter(len, (np.flatnonzero(is_sample), np.flatnonzero(~is_sample))):
        batches = batch_similar_documents(
            [terms[i] for i in subset], upper_bounds[subset], _BLOCK_DOCUMENTS
        )
        yield from (subset[batch] for batch in batches)


def _sample_rank(depth: int) -> int:
    """Return a strict upper bound on how many of a query's top ``depth`` hits are in the sample.

    The bound holds for all but 1 in 100,000 queries.
    """
    expected = depth * _SAMPLE_SHARE
    return math.ceil(expected + 4.5 * math.sqrt(expected) + 3)


def _scan(
    batches: Iterator[pa.RecordBatch],
    request: Broadcast,
    depth: int,
    dtype: np.dtype,
    vocabulary: int,
    floors: np.ndarray | int = 0,
    groups: np.ndarray | int = 0,
) -> Iterator[Columns]:
    """Scan a partition's unused documents for each query's top hits at or above its threshold."""
    query_terms, unused_bits, shard_offsets = request.value
    unused_mask = np.unpackbits(unused_bits).view(bool)
    lengths = np.zeros(len(unused_mask), np.int32)
    queries = QueryBatch(query_terms, vocabulary, groups)
    top_hits = _TopKHits(len(query_terms), floors, depth)
    initial_thresholds = top_hits.least_scores()
    for batch in batches:
        for row, block_upper_bound in enumerate(batch["ceiling"].to_numpy()):
            addresses = batch["addresses"][row].values.to_numpy()
            doc_numbers = shard_offsets[addresses >> _NUMBER_BITS] + (
                addresses & _LAST_NUMBER
            )
            is_candidate = unused_mask[doc_numbers]
            if (
                not is_candidate.any()
                or block_upper_bound < top_hits.least_scores().min()
            ):
                continue
            block = ScoringBlock.from_bytes(
                {n: batch[n][row].as_buffer() for n in _FIELDS}, dtype
            )
            weights, rare_postings = block.weights(is_candidate)
            postings = Postings(*rare_postings)
            upper_bounds = queries.ceilings(block.common, weights, postings).clip(
                max=block_upper_bound
            )
            if (upper_bounds < top_hits.least_scores()).all():
                continue
            # Select queries by initial threshold so rounding does not depend on earlier blocks.
            active_query_ids = np.flatnonzero(upper_bounds >= initial_thresholds)
            scores = queries.holds(block.common, active_query_ids) @ weights.T
            postings.add_to(scores, queries, active_query_ids)
            top_hits.offer(active_query_ids, scores, doc_numbers[is_candidate])
            lengths[doc_numbers] = batch["lengths"][row].values.to_numpy()
    query_ids, hits = top_hits.trim()
    if len(hits):
        bounds = find_run_bounds(query_ids)
        yield {
            "query": query_ids[bounds[:-1]],
            "hits": _pack_arrays(hits, bounds),
            "lengths": _pack_arrays(lengths.take(_decode_doc_numbers(hits)), bounds),
        }


def _merge(
    batch: pa.RecordBatch, queries: list[slice], depth: int
) -> Iterator[Columns]:
    hits, lengths = _unpack_hits_and_lengths(batch)
    results = [_merge_top_hits(hits[query], lengths[query], depth) for query in queries]
    yield {
        "query": batch["query"].take([query.start for query in queries]),
        "hits": [top_hits.tobytes() for top_hits, _ in results],
        "lengths": [top_lengths.tobytes() for _, top_lengths in results],
    }


def _merge_top_hits(
    hits: Sequence[np.ndarray], lengths: Sequence[np.ndarray], depth: int
) -> _SearchResult:
    all_hits = np.concatenate(hits)
    order = np.argsort(-all_hits)[:depth]
    return all_hits.take(order), np.concatenate(lengths).take(order)


def _break_ties_by_doc_number(
    hits: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document numbers and lengths of sorted hits, breaking ties by document number.

    Scores that differ only by rounding error are treated as equal.
    """
    scores = hits >> _NUMBER_BITS
    doc_numbers = _decode_doc_numbers(hits)
    ranks = np.cumsum(np.diff(scores, prepend=0) < -_TIE_STEPS)
    order = np.argsort(ranks << _NUMBER_BITS | doc_numbers, kind="stable")
    return doc_numbers[order].astype(np.uint32), lengths[order]


def _unpack_hits_and_lengths(
    rows: pa.RecordBatch | pa.Table,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    return unpack_arrays(rows["hits"], np.int64), unpack_arrays(
        rows["lengths"], np.int32
    )


def _pack_arrays(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return [values[start:end].tobytes() for start, end in pairwise(bounds.tolist())]


def _decode_doc_numbers(hits: np.ndarray) -> np.ndarray:
    return _LAST_NUMBER - (hits & _LAST_NUMBER)
