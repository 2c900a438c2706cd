"""Compressed block storage for a corpus, with efficient cross-block duplicate window detection.

A corpus has about as many windows as words or bytes, too many to shuffle as rows. Instead, each
block sorts and deduplicates its window fingerprints and sends them to their hash buckets in packed
messages. The buckets' replies are combined into a bitmap with one bit per fingerprint, so even a
passage shared by a third of all documents costs only one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    monotonically_increasing_id,
    struct,
)

from desklens.llm.arrays import (
    sizes_to_offsets,
    find_run_bounds,
    min_per_run,
    rolling_hash,
)
from desklens.llm.corpus import MAX_ID, select_keyed_texts
from desklens.llm.exchange import FAN_OUT, MESSAGE_SCHEMA, Exchange, Records
from desklens.llm.tasks import Columns, map_batches, split_batch, store

BLOCK_BYTES = 4 * 1024**2

_BLOCKS_PER_BUCKET = 2
_SCREENING_FIELDS = {"block": "i8", "entry": "i4", "short_print": "u4"}
_VERIFICATION_FIELDS = {
    "block": "i8",
    "entry": "i4",
    "owner": "i8",
    "prints": ("u8", 2),
}


@dataclass(frozen=True)
class DocumentBlock:
    """A block of concatenated whole documents and its side-input rows (``notes``)."""

    number: int
    doc_ids: pa.Array
    offsets: np.ndarray
    data: bytes
    notes: list[dict[str, Any]]

    @property
    def owners(self) -> np.ndarray:
        """Document ids, with nulls replaced by ``MAX_ID`` so they sort last."""
        return self.doc_ids.fill_null(MAX_ID).to_numpy()

    def texts(self) -> Iterator[bytes]:
        """Iterate over the documents as UTF-8 bytes."""
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))


class FingerprintSummary:
    """The distinct fingerprints for a set of windows in a block.

    ``doc_ids`` holds the document id of each window. With ``secondary_prints`` (verification),
    fingerprints are compared on 128 bits to find the first document containing each window.
    Without it (screening), every shared window is flagged, with a false positive rate of at most
    about 0.1%.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        prints: np.ndarray,
        secondary_prints: np.ndarray | None = None,
    ) -> None:
        self._order = np.argsort(prints)
        self._owners = doc_ids[self._order]
        sorted_hashes = [
            hashes[self._order]
            for hashes in (prints, secondary_prints)
            if hashes is not None
        ]
        self._bounds = find_run_bounds(*sorted_hashes)
        self._distinct = np.column_stack(
            [hashes[self._bounds[:-1]] for hashes in sorted_hashes]
        )
        self._first_owners = np.minimum.reduceat(self._owners, self._bounds[:-1])

    def questions(self, block_id: int, exchange: Exchange) -> Columns:
        """Build messages that route each fingerprint to its bucket, with the exchange's fields."""
        primary_hashes = self._distinct[:, 0]
        return exchange.send(
            block_id,
            to=((primary_hashes >> np.uint64(32)) * np.uint64(exchange.receivers))
            >> np.uint64(32),
            block=np.full(len(primary_hashes), block_id),
            entry=np.arange(len(primary_hashes), dtype=np.int32),
            owner=self._first_owners,
            short_print=primary_hashes.astype(np.uint32),
            prints=self._distinct,
        )

    def shared(self, replies: Sequence[dict[str, Any]]) -> np.ndarray:
        """Use screening replies to flag windows that may also occur in another document."""
        max_doc_ids = np.maximum.reduceat(self._owners, self._bounds[:-1])
        is_shared = self._flags(replies) | (max_doc_ids > self._first_owners)
        return self._unsorted(np.repeat(is_shared, np.diff(self._bounds)))

    def preceded(self, replies: Sequence[dict[str, Any]]) -> np.ndarray:
        """Use verification replies to flag windows that occur in a document with a smaller id."""
        run_lengths = np.diff(self._bounds)
        seen_in_block = self._owners > np.repeat(self._first_owners, run_lengths)
        return self._unsorted(
            seen_in_block | np.repeat(self._flags(replies), run_lengths)
        )

    def _flags(self, replies: Sequence[dict[str, Any]]) -> np.ndarray:
        flags = np.zeros(len(self._distinct), bool)
        for reply in replies:
            flags[
                np.flatnonzero(np.unpackbits(np.frombuffer(reply["flags"], np.uint8)))
            ] = True
        return flags

    def _unsorted(self, flags: np.ndarray) -> np.ndarray:
        restored = np.empty_like(flags)
        restored[self._order] = flags
        return restored


class ReplyChannel:
    """Routes values of one dtype back to blocks, as a single side-input row per block."""

    def __init__(self, num_receivers: int, kind: DTypeLike, fan_out: int) -> None:
        self._exchange = Exchange(
            num_receivers, {"block": "i8", "value": kind}, fan_out
        )

    def send(self, sender: int, block_ids: np.ndarray, values: np.ndarray) -> Columns:
        """Build messages that route each value to its block."""
        receiver_ids = (rolling_hash(block_ids, 1) >> np.uint64(32)) % np.uint64(
            self._exchange.receivers
        )
        return self._exchange.send(sender, receiver_ids, block=block_ids, value=values)

    def notes(
        self,
        messages: DataFrame,
        output_col: str,
        serialize: Callable[[np.ndarray], bytes],
    ) -> DataFrame:
        """Group the received values by ``block`` and serialize each group into ``output_col``."""

        def group_by_block(_receiver: int, records: Records) -> Iterator[Columns]:
            block_ids = np.unique(records["block"])
            payloads = [
                serialize(records["value"][records["block"] == block_id])
                for block_id in block_ids
            ]
            yield {"block": block_ids, output_col: payloads}

        return self._exchange.receive(
            messages, group_by_block, f"block long, {output_col} binary"
        )


class BlockTable:
    """A corpus materialized to shared storage in blocks of about ``block_bytes`` of text."""

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, fan_out: int = FAN_OUT
    ) -> None:
        def pack_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
            for chunk in split_batch(batch, "text", block_bytes):
                texts = chunk["text"].cast(pa.binary()).to_pylist()
                offsets = sizes_to_offsets([len(text) for text in texts])
                yield {
                    "doc_ids": [chunk["doc_id"].to_pylist()],
                    "offsets": [offsets],
                    "n_bytes": offsets[-1:],
                    "data": [zstandard.compress(b"".join(texts), 1)],
                }

        schema = "doc_ids array<long>, offsets array<long>, n_bytes long, data binary"
        blocks = map_batches(
            select_keyed_texts(docs).drop("doc_key"), pack_blocks, schema
        )
        self._rows = store(blocks.withColumn("block", monotonically_increasing_id()))
        total_bytes = self._rows.agg(F.sum("n_bytes")).first()[0] or 0
        self._buckets = max(
            math.ceil(total_bytes / (block_bytes * _BLOCKS_PER_BUCKET)),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        self._fan_out = fan_out

    def map(
        self,
        side_input: DataFrame | None,
        func: Callable[[DocumentBlock], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block, with its matching ``side_input`` rows in ``notes``."""
        blocks = self._rows.withColumn("notes", array().cast("array<int>"))
        if side_input is not None:
            payload = struct(*(name for name in side_input.columns if name != "block"))
            payloads_by_block = side_input.groupBy("block").agg(
                collect_list(payload).alias("notes")
            )
            blocks = self._rows.join(payloads_by_block, "block", "left")

        def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            for i in range(len(batch)):
                block = DocumentBlock(
                    batch["block"][i].as_py(),
                    batch["doc_ids"][i].values,
                    batch["offsets"][i].values.to_numpy(),
                    zstandard.decompress(batch["data"][i].as_buffer()),
                    batch["notes"][i].as_py() or [],
                )
                yield from func(block)

        return map_batches(blocks, process_batch, schema)

    def replies(self, kind: DTypeLike) -> ReplyChannel:
        """Create a channel that lets any task send values of dtype ``kind`` to the blocks."""
        return ReplyChannel(self._buckets, kind, self._fan_out)

    def ask(
        self,
        side_input: DataFrame | None,
        summarize: Callable[[DocumentBlock], FingerprintSummary],
        decisive: bool = False,
    ) -> DataFrame:
        """Compare fingerprints across blocks and return the match bitmaps as side-input rows.

        Runs verification if ``decisive``, otherwise screening. Blocks with no matches are omitted.
        """
        exchange = Exchange(
            self._buckets,
            _VERIFICATION_FIELDS if decisive else _SCREENING_FIELDS,
            self._fan_out,
        )
        reply_channel = self.replies("i4")

        def match_fingerprints(bucket_id: int, records: Records) -> Iterator[Columns]:
            if decisive:
                is_match = _flag_seen_in_earlier_doc(
                    records["prints"], records["owner"]
                )
            else:
                is_match = _flag_duplicates(records["short_print"])
            yield reply_channel.send(
                bucket_id, records["block"][is_match], records["entry"][is_match]
            )

        requests = self.map(
            side_input,
            lambda block: [summarize(block).questions(block.number, exchange)],
            MESSAGE_SCHEMA,
        )
        return reply_channel.notes(
            exchange.receive(requests, match_fingerprints, MESSAGE_SCHEMA),
            "flags",
            _pack_bitmap,
        )


def _flag_duplicates(prints: np.ndarray) -> np.ndarray:
    # Sorting fingerprints with their index packed into the low 32 bits is much faster than argsort.
    indexed = (prints.astype(np.uint64) << np.uint64(32)) | np.arange(
        len(prints), dtype=np.uint64
    )
    indexed.sort()
    run_lengths = np.diff(find_run_bounds(indexed >> np.uint64(32)))
    flags = np.zeros(len(prints), bool)
    flags[indexed[np.repeat(run_lengths > 1, run_lengths)].astype(np.uint32)] = True
    return flags


def _flag_seen_in_earlier_doc(prints: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    order = np.lexsort(prints.T)
    flags = np.empty(len(order), bool)
    flags[order] = doc_ids[order] > min_per_run(
        doc_ids[order], find_run_bounds(*prints[order].T)
    )
    return flags


def _pack_bitmap(entries: np.ndarray) -> bytes:
    return np.packbits(np.bincount(entries) > 0).tobytes()
