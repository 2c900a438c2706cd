"""Byte-level BPE encoding and decoding, with long documents distributed across executors.

A long text is split into overlapping chunks that are pre-tokenized in parallel. A scan that starts
mid-text quickly synchronizes with the scan of the previous chunk, and their first common boundary
is a split point (the ``seam`` column). No pre-token crosses a split point, so the segments between
them are encoded independently and their ids concatenated. Adjacent chunks with no common boundary
stay in one segment.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache, partial
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_min,
    array_prepend,
    arrow_udf,
    col,
    collect_list,
    count,
    first,
    flatten,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from desklens.llm.arrays import sizes_to_offsets, find_run_bounds
from desklens.llm.corpus import KEY_TYPE, id_from_key, select_keyed_texts
from desklens.llm.groups import explode_repeats
from desklens.llm.tasks import Columns, map_batches, split_batch, store
from desklens.shipping import ship_library

# Pre-tokens: contractions; letters, digits or symbols after an optional space; then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_BYTES = 32 * 1024
OVERLAP_BYTES = 256

_PRE_TOKEN = regex.compile(
    SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
)
_MIN_CHUNK_BYTES = 16
_SUB_BATCH_BYTES = 2 * 1024**2
_SUB_BATCH_IDS = 2**18
# tiktoken's regex engine overflows its stack on whitespace runs of about a megabyte.
_MAX_TIKTOKEN_CHARS = 256 * 1024


class BytePairCodec:
    """BPE encoder and decoder backed by a broadcast file of base64 tokens and their ranks."""

    def __init__(self, spark: SparkSession, ranks_path: str | os.PathLike[str]) -> None:
        ship_library(spark)
        self._ranks_file = spark.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def encode(
        self,
        docs: DataFrame,
        chunk_bytes: int = CHUNK_BYTES,
        overlap_bytes: int = OVERLAP_BYTES,
    ) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` per row, matching tiktoken without special tokens.

        Null or empty text produces an empty array. Every row is encoded independently, even if its
        id is null or duplicated, and empty input gives empty output. Texts that fit in one chunk
        are encoded without a shuffle. ``chunk_bytes`` and ``overlap_bytes`` only affect performance.
        """
        if chunk_bytes < max(overlap_bytes, _MIN_CHUNK_BYTES):
            raise ValueError(
                f"a chunk must hold its overlap and {_MIN_CHUNK_BYTES} bytes"
            )
        texts = select_keyed_texts(docs).select(
            "doc_key", col("text").cast("binary").alias("bytes")
        )
        is_long = length("bytes") > chunk_bytes
        short_texts = texts.filter(~is_long).withColumns(
            {"start": lit(0), "repeats": lit(1)}
        )
        segments = _pieces(texts.filter(is_long), chunk_bytes, overlap_bytes)

        sorted_segments = sort_array(collect_list(struct("start", "ids")))
        reassembled = (
            self._encode_pieces(segments.repartition("doc_key", "start"))
            .groupBy("doc_key", "repeats")
            .agg(flatten(sorted_segments["ids"]).alias("ids"))
        )
        columns = [id_from_key(col("doc_key")).alias("doc_id"), "ids"]
        encoded_long_texts = explode_repeats(reassembled, "doc_key").select(columns)
        return (
            self._encode_pieces(short_texts).select(columns).union(encoded_long_texts)
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Null input returns null, and an unknown id raises an error."""
        ranks_file = self._ranks_file

        @arrow_udf("binary")
        def concatenate(id_lists: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(ranks_file.value)
            bounds = find_run_bounds(id_lists.offsets.to_numpy()[:-1] // _SUB_BATCH_IDS)
            parts = [
                vocabulary.decode(id_lists[start:end])
                for start, end in pairwise(bounds)
            ]
            return pa.chunked_array(parts, pa.binary()).combine_chunks()

        return concatenate(ids)

    def _encode_pieces(self, segments: DataFrame) -> DataFrame:
        ranks_file = self._ranks_file

        def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            vocabulary = _vocabulary(ranks_file.value)
            for rows in split_batch(batch, "bytes", _SUB_BATCH_BYTES):
                ids = [
                    vocabulary.encode(segment) for segment in rows["bytes"].to_pylist()
                ]
                offsets = sizes_to_offsets([len(part) for part in ids])
                id_lists = pa.ListArray.from_arrays(
                    offsets, np.concatenate(ids).view(np.int32)
                )
                yield {"ids": id_lists} | {
                    key: rows[key] for key in ("doc_key", "start", "repeats")
                }

        schema = f"doc_key {KEY_TYPE}, start int, repeats long, ids array<int>"
        return map_batches(segments, encode_batch, schema)


def ids_sha256(ids: Column) -> Column:
    """Return the SHA-256 hex digest of token ids in the training format, little-endian uint32."""

    @arrow_udf("string")
    def digest(id_lists: pa.Array) -> pa.Array:
        arrays = id_lists.to_numpy(zero_copy_only=False)
        digests = [
            None if ids is None else sha256(ids.astype("<u4")).hexdigest()
            for ids in arrays
        ]
        return pa.array(digests, pa.string())

    return digest(ids)


class _Vocabulary:
    def __init__(self, ranks_file: bytes) -> None:
        lines = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def _tokens(self) -> pa.Array:
        token_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def encode(self, segment: bytes) -> np.ndarray:
        text = segment.decode(errors="replace")
        parts = [text] if len(text) <= _MAX_TIKTOKEN_CHARS else _PRE_TOKEN.findall(text)
        return np.concatenate([self._encode_part(part) for part in parts])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        tokens = self._tokens.take(id_lists.flatten())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def _encode_part(self, text: str) -> np.ndarray:
        if len(text) <= _MAX_TIKTOKEN_CHARS:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        return np.array(merge_pairs(text.encode(), self.ranks), np.uint32)


@lru_cache(maxsize=1)
def _vocabulary(ranks_file: bytes) -> _Vocabulary:
    return _Vocabulary(ranks_file)


def merge_pairs(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one pre-token by merging adjacent pairs, lowest rank first and leftmost on ties."""
    ends = list(range(1, len(data) + 1))
    prev_starts = list(range(-1, len(data)))
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (middle := ends[start]) < len(data):
            rank = ranks.get(data[start : ends[middle]])
            if rank is not None:
                heapq.heappush(merge_heap, (rank, start, middle, ends[middle]))

    for start in range(len(data)):
        push_candidate(start)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[data[start:end]] for start, end in enumerate(ends) if end]


def _pieces(texts: DataFrame, chunk_bytes: int, overlap_bytes: int) -> DataFrame:
    """Split texts into segments, each with its ``bytes``, ``start`` and its row's ``repeats``."""
    distinct_texts = store(
        texts.groupBy("doc_key").agg(
            first("bytes").alias("bytes"), count("*").alias("repeats")
        )
    )
    starts = sequence(lit(0), length("bytes") - 1, lit(chunk_bytes))
    chunks = transform(
        starts, lambda pos: _slice_segment(pos, pos + chunk_bytes + overlap_bytes)
    )
    boundaries = map_batches(
        distinct_texts.select("doc_key", inline(chunks)).repartition(
            "doc_key", "start"
        ),
        partial(
            _pretokenize_chunks, chunk_bytes=chunk_bytes, overlap_bytes=overlap_bytes
        ),
        f"doc_key {KEY_TYPE}, border int, ending array<int>, starting array<int>",
    )
    splits = store(
        boundaries.groupBy("doc_key", "border")
        .agg(
            array_min(array_intersect(F.max("ending"), F.max("starting"))).alias("seam")
        )
        .groupBy("doc_key")
        .agg(sort_array(collect_list("seam")).alias("seams"))
    )
    segments = zip_with(
        array_prepend("seams", 0),
        array_append("seams", length("bytes")),
        _slice_segment,
    )
    return distinct_texts.join(splits, "doc_key").select(
        "doc_key", "repeats", inline(segments)
    )


def _slice_segment(start: Column, end: Column) -> Column:
    content = substring("bytes", start + 1, end - start)
    return struct(start.alias("start"), content.alias("bytes"))


def _pretokenize_chunks(
    batch: pa.RecordBatch, chunk_bytes: int, overlap_bytes: int
) -> Iterator[Columns]:
    """Pre-tokenize each chunk and yield the safe boundaries in its leading and trailing overlap."""
    starts = batch["start"].to_numpy()
    leading, trailing = [], []
    for start, chunk in zip(starts.tolist(), batch["bytes"].to_pylist()):
        tokens = _PRE_TOKEN.findall(chunk.decode(errors="surrogateescape"))
        head = _iter_token_boundaries(tokens, overlap_bytes)
        leading.append(
            [
                start + size
                for size, left, right in head
                if _is_safe_boundary(left, right)
            ]
        )
        # Skip the last pre-tokens: the chunk's end may truncate them or split a character.
        tail = list(_iter_token_boundaries(reversed(tokens), len(chunk) - chunk_bytes))[
            2:
        ]
        end = start + len(chunk)
        trailing.append(
            [end - size for size, right, left in tail if _is_safe_boundary(left, right)]
        )
    keys = batch["doc_key"]
    nulls = pa.nulls(len(batch))
    yield {"doc_key": keys, "border": starts, "starting": leading, "ending": nulls}
    yield {
        "doc_key": keys,
        "border": starts + chunk_bytes,
        "starting": nulls,
        "ending": trailing,
    }


def _iter_token_boundaries(
    tokens: Iterable[str], max_bytes: int
) -> Iterator[tuple[int, str, str]]:
    """Yield the byte offset and the two adjacent pre-tokens of each boundary below ``max_bytes``."""
    offset = 0
    for token, next_token in pairwise(tokens):
        offset += len(token.encode(errors="surrogateescape"))
        if offset >= max_bytes:
            return
        yield offset, token, next_token


def _is_safe_boundary(left: str, right: str) -> bool:
    """Return whether splitting between two pre-tokens preserves pre-tokenization on both sides.

    Whitespace is tokenized differently at the end of a text. A code point that is unassigned in
    this Python's Unicode database may be a letter to one regex engine but not to the other.
    """
    has_unassigned = "Cn" in (
        unicodedata.category(left[-1]),
        unicodedata.category(right[0]),
    )
    return not (left[-1].isspace() or has_unassigned)
