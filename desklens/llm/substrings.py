"""Deduplicate passages across documents by iteratively doubling the word window (n-gram) length.

A window can occur in two documents only if all of its shorter subwindows do. Short windows are
counted first, using cheap fingerprints. Only the duplicated ones are extended to twice the length,
and this repeats until the target length is reached or no candidates remain.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import compress, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from desklens.llm.arrays import sizes_to_offsets, rolling_hash, rolling_min, hash_words
from desklens.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlock,
    BlockTable,
    FingerprintSummary,
)
from desklens.llm.exchange import FAN_OUT
from desklens.llm.tasks import Columns, store


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    first_level: int = 4,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, and windows are matched against the original input. Each
    row yields ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (remaining words, space-joined).

    Null or empty text has no words, and long texts are never truncated. Duplicates within a
    document or between rows with the same id are kept, null ids sort last, and empty input produces
    empty output. Full-length windows are compared by 128-bit fingerprint. ``first_level``,
    ``block_bytes`` and ``fan_out`` affect performance only.
    """
    if window < 1 or first_level < 1:
        raise ValueError("window and first_level must be at least 1")
    levels = [min(first_level, window)]
    while levels[-1] < window:
        levels.append(min(2 * levels[-1], window))

    blocks = BlockTable(docs, block_bytes, fan_out)
    replies_df = None
    for level, length in enumerate(levels, start=1):
        is_final = length == window
        summarize = partial(
            _summarize_candidates, levels=levels[:level], decisive=is_final
        )
        level_df = store(
            blocks.ask(replies_df, summarize, is_final).withColumn(
                "length", lit(length)
            )
        )
        replies_df = level_df if replies_df is None else replies_df.union(level_df)
        if level_df.isEmpty():
            break  # No window is shared across blocks, so the remaining levels can run locally.
    schema = "doc_id long, n_words long, n_removed long, text string"
    return blocks.map(replies_df, partial(_rewrite_block, levels=levels), schema)


class _CandidateWindows:
    """A block's windows of length ``levels[-1]`` that were not pruned at an earlier level.

    Candidates are recomputed from the replies, which take one bit per window, to avoid storing
    positions or fingerprints between levels.
    """

    def __init__(self, block: DocumentBlock, levels: Sequence[int]) -> None:
        word_hashes = [hash_words(text.split()) for text in block.texts()]
        self.counts = np.array([len(hashes) for hashes in word_hashes])
        self._notes = block.notes
        self._words = np.concatenate(word_hashes)
        self._owners = np.repeat(block.owners, self.counts)
        words_left = np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self._words)
        )

        self.length = levels[0]
        self.starts = np.flatnonzero(words_left >= self.length)
        for next_length in levels[1:]:
            is_shared = np.zeros(len(self._words), bool)
            is_shared[self.starts] = self.tally(decisive=False).shared(self.answers())
            starts = np.flatnonzero(
                rolling_min(is_shared, next_length - self.length + 1)
            )
            self.length = next_length
            self.starts = starts[words_left[starts] >= next_length]

    def tally(self, decisive: bool) -> FingerprintSummary:
        """Summarize the windows' fingerprints, using two hash lanes if ``decisive``."""
        lanes = (0, 1) if decisive else (0,)
        fingerprints = (
            rolling_hash(self._words, self.length, lane)[self.starts] for lane in lanes
        )
        return FingerprintSummary(self._owners[self.starts], *fingerprints)

    def answers(self) -> list[dict]:
        """Return the cross-block lookup replies for the current window length."""
        return [reply for reply in self._notes if reply["length"] == self.length]


def _summarize_candidates(
    block: DocumentBlock, levels: Sequence[int], decisive: bool
) -> FingerprintSummary:
    return _CandidateWindows(block, levels).tally(decisive)


def _rewrite_block(block: DocumentBlock, levels: Sequence[int]) -> Iterator[Columns]:
    windows = _CandidateWindows(block, levels)
    duplicate_starts = windows.starts[
        windows.tally(decisive=True).preceded(windows.answers())
    ]
    offsets = sizes_to_offsets(windows.counts)
    coverage_deltas = np.zeros(offsets[-1] + 1, np.int32)
    coverage_deltas[duplicate_starts] += 1
    coverage_deltas[duplicate_starts + windows.length] -= 1
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    keep_flags = keep_mask.tobytes()
    yield {
        "doc_id": block.doc_ids,
        "n_words": windows.counts,
        "n_removed": np.diff(sizes_to_offsets(~keep_mask)[offsets]),
        "text": [
            b" ".join(compress(text.split(), keep_flags[start:end])).decode(
                errors="replace"
            )
            for text, (start, end) in zip(block.texts(), pairwise(offsets.tolist()))
        ],
    }
