"""Vectorized byte-level BPE merges over a column of short text pieces."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from desklens.llm.arrays import sizes_to_offsets

_POSITION_BITS = 6
PIECE_BYTES = 2**_POSITION_BITS

# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_REMAPPED_CODE_POINTS = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}
_BYTE_TO_UNICODE = [chr(_REMAPPED_CODE_POINTS.get(byte, byte)) for byte in range(256)]


class MergeTable:
    """BPE merge table built from a ``tokenizers`` file's ``model``, which must pass ``suits``."""

    def __init__(self, model: Mapping[str, Any], dtype: np.dtype) -> None:
        vocab = model["vocab"]
        merges = {
            vocab[left] << 32 | vocab[right]: vocab[left + right]
            for left, right in model["merges"]
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array(list(merges.values()), dtype)
        self._inner, self._final = np.array(
            [vocab[s] for s in _get_byte_symbols(model)], dtype
        ).reshape(2, -1)

    @staticmethod
    def suits(model: Mapping[str, Any]) -> bool:
        """Return whether the model covers every byte and only applies merges in rank order."""
        return (
            model["type"] == "BPE"
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and all(symbol in model["vocab"] for symbol in _get_byte_symbols(model))
        )

    def encode(self, pieces: pa.StringArray) -> pa.BinaryArray:
        """Return the packed token ids of each piece. Pieces must not exceed ``PIECE_BYTES``.

        Pieces with the same symbol count form the columns of one matrix. Each step applies every
        piece's lowest-ranked merge (leftmost on ties), then batches the results with the pieces
        that are one symbol shorter.
        """
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), "")
        text_bytes = np.frombuffer(joined[0].as_buffer(), np.uint8)
        sizes = pc.binary_length(pieces).to_numpy()
        starts = sizes_to_offsets(sizes)
        max_size = int(sizes.max(initial=1))
        piece_indices = np.empty(0, np.intp)
        symbols = np.empty((max_size, 0), self._merged.dtype)
        ranks = np.empty((max_size - 1, 0), np.uint32)
        finished_indices = [np.flatnonzero(sizes == 0)]
        ids = []
        counts = np.zeros(len(sizes), np.int64)
        for size in range(max_size, 0, -1):
            new_indices = np.flatnonzero(sizes == size)
            new_bytes = text_bytes.take(starts[new_indices] + np.arange(size)[:, None])
            new_symbols = np.vstack(
                [self._inner.take(new_bytes[:-1]), self._final.take(new_bytes[-1:])]
            )
            piece_indices = np.hstack([piece_indices, new_indices])
            symbols = np.hstack([symbols, new_symbols])
            ranks = np.hstack([ranks, self._ranks(new_symbols[:-1], new_symbols[1:])])

            no_merge = len(self._merged) << _POSITION_BITS
            pair_positions = np.arange(size - 1, dtype=np.uint32)[:, None]
            best_merges = (ranks << _POSITION_BITS | pair_positions).min(
                axis=0, initial=no_merge
            )
            finished = np.flatnonzero(best_merges == no_merge)
            active = np.flatnonzero(best_merges < no_merge)
            finished_indices.append(piece_indices[finished])
            ids.append(symbols.take(finished, axis=1).T.ravel())
            counts[finished_indices[-1]] = size
            piece_indices = piece_indices[active]
            symbols, ranks = self._merge(
                symbols.take(active, 1), ranks.take(active, 1), best_merges[active]
            )
        order = np.concatenate(finished_indices)
        inverse_order = np.empty(len(sizes), np.int64)
        inverse_order[order] = np.arange(len(order))
        return _pack_ids(np.concatenate(ids), counts[order]).take(inverse_order)

    def _merge(
        self, symbols: np.ndarray, ranks: np.ndarray, best_merges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = (best_merges % PIECE_BYTES).astype(np.intp)
        is_before_merge = np.arange(len(ranks))[:, None] < positions
        symbols = np.where(is_before_merge, symbols[:-1], symbols[1:])
        symbols[positions, np.arange(len(positions))] = self._merged.take(
            best_merges >> _POSITION_BITS
        )
        ranks = np.where(is_before_merge[:-1], ranks[:-1], ranks[1:])
        for pair_positions in (positions - 1, positions):
            piece_indices = np.flatnonzero(
                (pair_positions >= 0) & (pair_positions < len(ranks))
            )
            flat_indices = (
                pair_positions[piece_indices] * len(positions) + piece_indices
            )
            ranks.put(
                flat_indices,
                self._ranks(
                    symbols.take(flat_indices),
                    symbols.take(flat_indices + len(positions)),
                ),
            )
        return symbols, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair. Pairs without a merge rule rank last."""
        indices = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return np.minimum(indices.astype(np.uint32), len(self._merged)).reshape(
            left.shape
        )


def _get_byte_symbols(model: Mapping[str, Any]) -> list[str]:
    """Return the symbols for all 256 bytes, followed by their end-of-word variants."""
    return _BYTE_TO_UNICODE + [
        symbol + (model["end_of_word_suffix"] or "") for symbol in _BYTE_TO_UNICODE
    ]


def _pack_ids(ids: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Split ``ids`` into consecutive runs of lengths ``counts`` and pack each as a binary value."""
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(counts) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )
