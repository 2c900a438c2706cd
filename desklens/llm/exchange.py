"""Shuffle a large number of small records as a few large, batched messages.

If every task sent a message to every receiver, the message count would grow quadratically with the
corpus size until each message held a single record. Each sender therefore emits at most ``fan_out``
messages. With more receivers than that, a message goes to a relay (the ``stop`` column) that serves
a range of receivers and repartitions its records. Each relay has one salt bucket (the ``team``
column) per receiver it serves, so each bucket holds about one receiver's load.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from desklens.llm.arrays import find_run_bounds
from desklens.llm.tasks import Columns, map_groups

#: One hop reaches 512 receivers, two reach 262,144 and three reach 134 million.
FAN_OUT = 512
MESSAGE_SCHEMA = "stop long, team long, content binary"

#: Maps each field name to an array with one element or row per record.
Records = Mapping[str, np.ndarray]


class Exchange:
    """Routes records with the given ``fields`` to zero-indexed receivers, in arbitrary order."""

    def __init__(
        self,
        num_receivers: int,
        fields: Mapping[str, DTypeLike],
        fan_out: int = FAN_OUT,
    ) -> None:
        if num_receivers < 1 or fan_out < 2:
            raise ValueError("an exchange needs a receiver and a fan_out of at least 2")
        self.receivers = num_receivers
        self._fields = {
            name: np.dtype(dtype) for name, dtype in {"to": "i4", **fields}.items()
        }
        num_hops = next(n for n in count(1) if fan_out**n >= num_receivers)
        branching_factor = next(n for n in count(1) if n**num_hops >= num_receivers)
        # Number of receivers that a relay serves after each hop.
        self._strides = [branching_factor**hop for hop in reversed(range(num_hops))]

    def send(self, sender_id: int, to: np.ndarray, **records: np.ndarray) -> Columns:
        """Batch records into ``MESSAGE_SCHEMA`` rows by destination. Use distinct sender ids."""
        salt = xxhash.xxh32_intdigest(str(sender_id).encode())
        return self._deal({"to": to, **records}, salt, self._strides[0])

    def receive(
        self,
        messages_df: DataFrame,
        func: Callable[[int, Records], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Call ``func(receiver_id, records)`` for every receiver with at least one record."""

        def relay(salt: int, records: Records, stride: int) -> Iterator[Columns]:
            yield self._deal(records, salt, stride)

        for stride in self._strides[1:]:
            messages_df = self._gather(
                messages_df, "team", partial(relay, stride=stride), MESSAGE_SCHEMA
            )
        return self._gather(messages_df, "stop", func, schema)

    def _gather(
        self,
        messages_df: DataFrame,
        id_col: str,
        func: Callable[[int, Records], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        def process_groups(
            batch: pa.RecordBatch, groups: list[slice]
        ) -> Iterator[Columns]:
            for group in groups:
                records = self._unpack(batch["content"][group])
                yield from func(batch[id_col][group.start].as_py(), records)

        return map_groups(messages_df, ["stop", "team"], process_groups, schema)

    def _deal(self, records: Records, salt: int, stride: int) -> Columns:
        relay_ids = records["to"].astype(np.int64) // stride
        order = np.argsort(relay_ids, kind="stable")
        bounds = find_run_bounds(relay_ids[order])
        columns = [
            np.asarray(records[name], dtype.base).take(order, axis=0)
            for name, dtype in self._fields.items()
        ]
        compress = zstandard.ZstdCompressor(level=1).compress
        return {
            "stop": relay_ids[order[bounds[:-1]]],
            "team": np.full(len(bounds) - 1, salt % stride),
            "content": [
                compress(
                    b"".join(_delta_encode(column[start:end]) for column in columns)
                )
                for start, end in pairwise(bounds)
            ],
        }

    def _unpack(self, payloads: pa.BinaryArray) -> Records:
        record_bytes = sum(dtype.itemsize for dtype in self._fields.values())
        chunks = {name: [] for name in self._fields}
        for payload in payloads:
            data = zstandard.decompress(payload.as_buffer())
            offset = 0
            for name, dtype in self._fields.items():
                column = np.frombuffer(data, dtype, len(data) // record_bytes, offset)
                chunks[name].append(_delta_decode(column))
                offset += column.nbytes
        return {name: np.concatenate(arrays) for name, arrays in chunks.items()}


def _delta_encode(column: np.ndarray) -> bytes:
    """Serialize a column, delta-encoding signed integers so equal or consecutive ones compress."""
    if column.dtype.kind == "i":
        column = np.diff(column, axis=0, prepend=column.dtype.type(0))
    return column.tobytes()


def _delta_decode(column: np.ndarray) -> np.ndarray:
    return (
        np.cumsum(column, axis=0, dtype=column.dtype)
        if column.dtype.kind == "i"
        else column
    )
