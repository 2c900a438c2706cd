"""Pack context windows with each seed document's nearest unused neighbours, searching in batches.

Seeds in the same batch may retrieve the same documents, so they are assigned sequentially. A seed
with too few hits to fill its window is assigned nothing and retried, at a greater search depth if
many seeds fail. The search depth therefore never forces a window to use a worse neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from desklens.llm.retrieval import Neighbours, ShardedIndex

SEARCH_SEEDS = 2048
WINDOW_DOCUMENTS = 2048

#: Document number, start within the document, length, sequence id and offset within the sequence.
Piece = tuple[int, int, int, int, int]


def fill_windows(
    index: ShardedIndex, window: int, search_seeds: int
) -> Iterator[Piece]:
    """Yield the pieces of every document in the order they are packed into windows."""
    pool = _DocumentPool(index.size, window)
    depth = min_depth = max(search_seeds // 4, 1)
    while pool.left:
        if pool.left - len(pool.waiting) <= max(search_seeds, depth):
            pool.release()
        if pool.left <= search_seeds:
            seeds, depth = pool.seeds(pool.left), pool.left
        else:
            seeds = pool.seeds(max(search_seeds * min_depth // depth, 1))
        neighbours_by_seed = index.search(np.array(seeds), pool.unused, depth)

        n_unfilled = 0
        for seed in seeds:
            while seed in neighbours_by_seed and (
                pool.unused[seed] or seed in pool.waiting
            ):
                members = pool.choose(seed, neighbours_by_seed[seed])
                if members is None:
                    n_unfilled += 1
                    break
                yield from pool.place(members)
                seed = members[-1][0]
        if n_unfilled > len(seeds) / 2:
            depth *= 2
        elif n_unfilled < len(seeds) / 16:
            depth = max(depth // 2, min_depth)


class _DocumentPool:
    """Documents still to be packed: ``unused`` ones and split ones ``waiting`` to seed a window."""

    def __init__(self, n_docs: int, window: int) -> None:
        self.left = n_docs
        self.unused = np.ones(n_docs, bool)
        self.waiting: set[int] = set()
        self._window = window
        self._starts: dict[int, int] = {}
        self._sequence = 0

    def release(self) -> None:
        """Make the remainders of split documents eligible as neighbours, to avoid padding each."""
        self.unused[list(self.waiting)] = True
        self.waiting.clear()

    def seeds(self, count: int) -> list[int]:
        """Select seeds: split documents, then evenly spaced unused ones to minimize contention."""
        split_docs = sorted(self.waiting)[:count]
        unused_docs = np.flatnonzero(self.unused)
        n_new = min(count - len(split_docs), len(unused_docs))
        return split_docs + [
            int(unused_docs[i * len(unused_docs) // n_new]) for i in range(n_new)
        ]

    def choose(self, seed: int, neighbours: Neighbours) -> list[tuple[int, int]] | None:
        """Return each window member's document number and token count, or None if too few hits."""
        members = [(seed, neighbours.seed_length)]
        free_tokens = (
            self._starts.get(seed, 0) - neighbours.seed_length
        ) % self._window
        for hit in np.flatnonzero(
            self.unused[neighbours.numbers] & (neighbours.numbers != seed)
        ):
            if free_tokens <= 0 or len(members) == WINDOW_DOCUMENTS:
                break
            doc_number = int(neighbours.numbers[hit])
            length = int(neighbours.lengths[hit])
            members.append((doc_number, length))
            free_tokens -= length - self._starts.get(doc_number, 0)
        return (
            members
            if free_tokens <= 0 or len(members) in (WINDOW_DOCUMENTS, self.left)
            else None
        )

    def place(self, members: list[tuple[int, int]]) -> list[Piece]:
        """Pack the members in order, queuing the last one's partial-window overflow as a seed."""
        pieces, offset = [], 0
        for doc_number, n_tokens in members:
            self.unused[doc_number] = False
            self.waiting.discard(doc_number)
            start = self._starts.pop(doc_number, 0)
            while start < n_tokens:
                length = min(n_tokens - start, self._window - offset)
                if (
                    offset == 0
                    and length < self._window
                    and doc_number != members[0][0]
                ):
                    self._starts[doc_number] = start
                    self.waiting.add(doc_number)
                    return pieces
                pieces.append((doc_number, start, length, self._sequence, offset))
                start = start + length
                offset = (offset + length) % self._window
                self._sequence += offset == 0
            self.left -= 1
        self._sequence += offset > 0
        return pieces
