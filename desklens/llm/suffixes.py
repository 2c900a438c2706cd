"""Deduplicate byte substrings across documents using a distributed suffix array.

The array is sparse but still finds every duplicate. Each minimum-length substring has an *anchor*:
the start of its lowest-hashing seed (its minimizer). The anchor depends only on the substring, so
equal substrings have it at the same offset, and only suffixes that start at an anchor need to be
sorted. Each suffix also stores a few preceding bytes. Anchors whose seed occurs in no other
document are dropped, since no substring containing that seed can be a duplicate.

The suffixes are range-partitioned using sampled splitters. Each range is sorted with multikey
quicksort and scanned by longest common prefix (LCP); runs at its boundaries are then compared with
those of the other ranges. Every match is verified on the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, size

from desklens.llm.arrays import find_run_bounds, min_per_run, rolling_hash, rolling_min
from desklens.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlock,
    BlockTable,
    ReplyChannel,
    FingerprintSummary,
)
from desklens.llm.exchange import FAN_OUT, MESSAGE_SCHEMA, Exchange, Records
from desklens.llm.groups import with_group_aggregates
from desklens.llm.multikey import common_prefix_lengths, multikey_quicksort
from desklens.llm.tasks import Columns, map_batches, store

BUCKET_SUFFIXES = 128 * 1024

_SAMPLES_PER_BUCKET = 64
_MAX_SAMPLES = 2**21
_SCAN_BYTES = 32 * 1024
_POSITION_MASK = np.uint64(2**17 - 1)
_SUFFIXES_PER_ROW = 256 * 1024
# Each row is either a message of spans to remove or a substring at a range boundary.
_MATCHES_SCHEMA = (
    f"{MESSAGE_SCHEMA}, block long, spans binary, string binary, owner long"
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs in a document with a smaller id.

    Texts are read as UTF-8 and matched against the original input; matches never span documents.
    Each row yields ``doc_id``, ``n_bytes``, ``spans`` (``start`` and exclusive ``end`` of each
    maximal removed run) and ``kept``, which is binary because a removal may split a character.

    Null text is treated as empty, and long texts are never truncated. Duplicates within a document
    or between rows with the same id are kept, null ids sort last, and empty input produces empty
    output. ``bucket_suffixes``, ``block_bytes`` and ``fan_out`` affect performance only.
    """
    if not 1 <= min_length <= _SCAN_BYTES:
        raise ValueError(f"min_length must be 1 to {_SCAN_BYTES}")
    shape = _SuffixLayout(min_length)
    blocks = BlockTable(docs, block_bytes, fan_out)
    seed_replies_df = store(
        blocks.ask(None, lambda block: _Anchors(block, shape).tally)
    )
    schema = "block long, count long, suffixes binary, sample array<binary>"
    extract = partial(
        _extract_shared_suffixes,
        shape=shape,
        rate=_SAMPLES_PER_BUCKET / bucket_suffixes,
    )
    suffixes_df = store(blocks.map(seed_replies_df, extract, schema))

    range_bounds = _compute_range_bounds(suffixes_df, shape, bucket_suffixes)
    splitters = docs.sparkSession.sparkContext.broadcast(range_bounds)
    ranges = Exchange(
        len(range_bounds) + 1, {"block": "i8", "suffix": shape.record}, fan_out
    )
    partition = partial(_deal, shape=shape, splitters=splitters, ranges=ranges)
    partitioned_df = map_batches(
        suffixes_df.select("block", "suffixes"), partition, MESSAGE_SCHEMA
    )
    replies = blocks.replies(("u4", 2))
    search = partial(_search_range, shape=shape, replies=replies)
    matches_df = store(ranges.receive(partitioned_df, search, _MATCHES_SCHEMA))

    boundary_df = matches_df.filter(col("string").isNotNull())
    cross_range_df = with_group_aggregates(
        boundary_df, ["string"], ["block", "spans"], first=F.min("owner")
    )
    messages_df = matches_df.select(partitioned_df.columns).dropna()
    within_range_df = replies.notes(messages_df, "spans", np.ndarray.tobytes)
    duplicates_df = within_range_df.union(
        cross_range_df.filter("owner > first").select("block", "spans")
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return blocks.map(duplicates_df, _remove_spans, schema)


@dataclass(frozen=True)
class _SuffixLayout:
    """Suffix record sizes derived from the minimum duplicate length."""

    length: int

    @property
    def seed(self) -> int:
        """Seed length. Longer seeds give fewer chance matches; shorter ones give fewer anchors."""
        return max(2 * self.length // 5, 1)

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from the start of its substring."""
        return self.length - self.seed

    @property
    def record(self) -> np.dtype:
        """Dtype of a suffix, whose substrings start ``nearest`` to ``farthest`` bytes before it."""
        text_fields = [
            ("ahead", "u1", (self.length,)),
            ("behind", "u1", (self.reach + 1,)),
        ]
        location_fields = [
            ("nearest", "u2"),
            ("farthest", "u2"),
            ("position", "u4"),
            ("owner", "i8"),
        ]
        return np.dtype(text_fields + location_fields)

    def range_keys(self, suffixes: np.ndarray, block: int) -> np.ndarray:
        """Return the leading bytes plus a salt, so equal suffixes can be split across ranges."""
        salts = np.random.default_rng(block).integers(
            256, size=(len(suffixes), 4), dtype=np.uint8
        )
        return np.hstack([suffixes["ahead"], salts]).view(f"S{self.length + 4}").ravel()


class _Anchors:
    """A block's anchors, each with the first and last start offset of the substrings it anchors."""

    def __init__(self, block: DocumentBlock, shape: _SuffixLayout) -> None:
        data = np.frombuffer(block.data, np.uint8)
        chunks = [np.zeros((4, 0), np.int64)]
        for start in range(0, len(data) - shape.length + 1, _SCAN_BYTES):
            seed_hashes = rolling_hash(
                data[start : start + _SCAN_BYTES + shape.length - 1], shape.seed
            )
            sort_keys = (seed_hashes & ~_POSITION_MASK) | np.arange(
                len(seed_hashes), dtype=np.uint64
            )
            minimizers = rolling_min(sort_keys, shape.reach + 1)
            bounds = find_run_bounds(minimizers)
            chunk_offsets = (minimizers[bounds[:-1]] & _POSITION_MASK).astype(np.int64)
            spans = np.stack([chunk_offsets, bounds[:-1], bounds[1:] - 1]) + start
            chunks.append(np.vstack([spans, seed_hashes[chunk_offsets].view(np.int64)]))
        positions, first, last, seed_hashes = np.hstack(chunks)

        doc_indices = np.searchsorted(block.offsets, positions, side="right") - 1
        first = np.maximum(first, block.offsets[doc_indices])
        last = np.minimum(last, block.offsets[doc_indices + 1] - shape.length)
        is_valid = first <= last
        self.positions = positions[is_valid]
        self.first = first[is_valid]
        self.last = last[is_valid]
        self.owners = block.owners[doc_indices[is_valid]]
        # Minimizer hashes are biased low, so rehash them to avoid bucket skew.
        self.tally = FingerprintSummary(
            self.owners, rolling_hash(seed_hashes[is_valid], 1, lane=1)
        )


def _extract_shared_suffixes(
    block: DocumentBlock, shape: _SuffixLayout, rate: float
) -> Iterator[Columns]:
    anchors = _Anchors(block, shape)
    shared_indices = np.flatnonzero(anchors.tally.shared(block.notes))
    padded = np.pad(
        np.frombuffer(block.data, np.uint8), (shape.reach + 1, shape.length)
    )
    context_windows = sliding_window_view(padded, shape.reach + 1 + shape.length)
    prefix_masks = np.tri(shape.length + 1, shape.length, -1, dtype=np.uint8)
    rng = np.random.default_rng([block.number, 1])

    for start in range(0, len(shared_indices), _SUFFIXES_PER_ROW):
        indices = shared_indices[start : start + _SUFFIXES_PER_ROW]
        suffixes = np.empty(len(indices), shape.record)
        suffixes["position"] = positions = anchors.positions[indices]
        suffixes["nearest"] = min_offsets = positions - anchors.last[indices]
        suffixes["farthest"] = max_offsets = positions - anchors.first[indices]
        suffixes["owner"] = anchors.owners[indices]
        # Zero the bytes not covered by any of a suffix's substrings to improve compression.
        context = context_windows[positions]
        suffixes["ahead"] = (
            context[:, shape.reach + 1 :] * prefix_masks[shape.length - min_offsets]
        )
        suffixes["behind"] = (
            context[:, shape.reach :: -1] * prefix_masks[max_offsets, : shape.reach + 1]
        )
        sample = suffixes[rng.random(len(suffixes)) < rate]
        yield {
            "block": [block.number],
            "count": [len(suffixes)],
            "suffixes": [zstandard.compress(suffixes.tobytes(), 1)],
            "sample": [shape.range_keys(sample, block.number).tolist()],
        }


def _compute_range_bounds(
    suffixes_df: DataFrame, shape: _SuffixLayout, bucket_suffixes: int
) -> np.ndarray:
    """Return evenly spaced keys from a sorted sample, capped at about ``_MAX_SAMPLES`` keys."""
    n_suffixes, n_sampled = suffixes_df.agg(
        F.sum("count"), F.sum(size("sample"))
    ).first()
    fraction = min(1.0, _MAX_SAMPLES / (n_sampled or 1))
    sample_df = suffixes_df.select(explode("sample").alias("key")).sample(
        fraction=fraction, seed=0
    )
    keys = np.sort(
        np.array(sample_df.toArrow()["key"].to_pylist(), f"S{shape.length + 4}")
    )
    n_buckets = max(min(math.ceil((n_suffixes or 0) / bucket_suffixes), len(keys)), 1)
    return keys[np.arange(1, n_buckets) * len(keys) // n_buckets]


def _deal(
    batch: pa.RecordBatch, shape: _SuffixLayout, splitters: Broadcast, ranges: Exchange
) -> Iterator[Columns]:
    for block_id, compressed in zip(batch["block"].to_pylist(), batch["suffixes"]):
        suffixes = np.frombuffer(
            zstandard.decompress(compressed.as_buffer()), shape.record
        )
        range_ids = np.searchsorted(
            splitters.value, shape.range_keys(suffixes, block_id)
        )
        yield ranges.send(
            block_id,
            range_ids,
            block=np.full(len(range_ids), block_id),
            suffix=suffixes,
        )


def _search_range(
    number: int, dealt: Records, shape: _SuffixLayout, replies: ReplyChannel
) -> Iterator[Columns]:
    """Sort a range and yield its duplicate spans and the boundary substrings to match across ranges.

    Two substrings that start ``offset`` bytes before their anchors are equal if their suffixes
    share the first ``length - offset`` bytes and their reversed left contexts the first ``offset``.
    """
    suffix_order = multikey_quicksort(dealt["suffix"]["ahead"])
    suffixes = dealt["suffix"].take(suffix_order)
    block_ids = dealt["block"][suffix_order]
    owners, positions, min_offsets, max_offsets = (
        suffixes[name].astype(np.int64)
        for name in ("owner", "position", "nearest", "farthest")
    )
    suffix_lcp = common_prefix_lengths(suffixes["ahead"])
    seed_bounds = np.append(np.flatnonzero(suffix_lcp < shape.seed), len(suffixes))
    context_order = multikey_quicksort(suffixes["behind"], seed_bounds)
    context_lcp = common_prefix_lengths(suffixes["behind"][context_order])
    context_ranks = np.argsort(context_order, kind="stable")

    spans = np.zeros((len(suffixes), 2), np.uint32)
    for offset in range(shape.reach + 1):
        suffix_runs = np.cumsum(suffix_lcp < shape.length - offset)
        context_runs = np.cumsum(context_lcp < offset)
        rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        substring_ids = (
            suffix_runs[rows] * (len(suffixes) + 1) + context_runs[context_ranks[rows]]
        )
        order = np.argsort(substring_ids, kind="stable")
        rows = rows[order]
        is_duplicate = owners[rows] > min_per_run(
            owners[rows], find_run_bounds(substring_ids[order])
        )

        duplicates = rows[is_duplicate]
        spans[duplicates, 0] = positions[duplicates] - offset
        spans[duplicates, 1] = np.maximum(
            spans[duplicates, 1], spans[duplicates, 0] + shape.length
        )
        originals = rows[~is_duplicate]
        boundary_rows = originals[
            (suffix_runs[originals] == suffix_runs[0])
            | (suffix_runs[originals] == suffix_runs[-1])
        ]
        if len(boundary_rows):
            yield _build_boundary_rows(
                suffixes.take(boundary_rows), block_ids[boundary_rows], offset, shape
            )

    duplicates = np.flatnonzero(spans[:, 1])
    messages = replies.send(number, block_ids[duplicates], spans[duplicates])
    nulls = pa.nulls(len(messages["content"]))
    yield {**messages, **dict.fromkeys(("block", "spans", "string", "owner"), nulls)}


def _build_boundary_rows(
    suffixes: np.ndarray, block_ids: np.ndarray, offset: int, shape: _SuffixLayout
) -> Columns:
    prefixes = suffixes["behind"][:, :offset][:, ::-1]
    substrings = np.hstack([prefixes, suffixes["ahead"][:, : shape.length - offset]])
    starts = suffixes["position"] - offset
    return {
        **dict.fromkeys(("stop", "team", "content"), pa.nulls(len(block_ids))),
        "block": block_ids,
        "spans": [
            span.tobytes() for span in np.column_stack([starts, starts + shape.length])
        ],
        "string": [substring.tobytes() for substring in substrings],
        "owner": suffixes["owner"].tolist(),
    }


def _remove_spans(block: DocumentBlock) -> Iterator[Columns]:
    packed = b"".join(reply["spans"] for reply in block.notes)
    starts, ends = np.sort(
        np.frombuffer(packed, np.uint32).reshape(-1, 2).T.astype(np.int64)
    )
    doc_indices = np.searchsorted(block.offsets, starts, side="right") - 1
    run_ids = np.cumsum(starts > np.roll(ends, 1))
    bounds = find_run_bounds(doc_indices, run_ids)
    doc_indices = doc_indices[bounds[:-1]]
    merged_spans = (
        np.stack([starts[bounds[:-1]], ends[bounds[1:] - 1]])
        - block.offsets[doc_indices]
    )

    spans = [[] for _ in range(len(block.doc_ids))]
    for doc_index, start, end in zip(doc_indices.tolist(), *merged_spans.tolist()):
        spans[doc_index].append((start, end))
    deduped_texts = []
    for text, removed_spans in zip(block.texts(), spans):
        padded_spans = [(0, 0), *removed_spans, (len(text), len(text))]
        deduped_texts.append(
            b"".join(text[left[1] : right[0]] for left, right in pairwise(padded_spans))
        )
    yield {
        "doc_id": block.doc_ids,
        "n_bytes": np.diff(block.offsets),
        "spans": spans,
        "kept": deduped_texts,
    }
