"""Tests that records reach their receivers intact and that fan-out bounds the message count."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from desklens.llm.exchange import MESSAGE_SCHEMA, Exchange
from desklens.llm.tasks import map_batches
from tests.llm.corpora import collect_multiset

INT64_BOUNDS = (-(2**63), 2**63 - 1)


@pytest.mark.parametrize(("receivers", "fan_out"), [(1, 2), (23, 23), (23, 5), (23, 3)])
def test_each_receiver_gets_all_its_records_in_one_batch(spark, receivers, fan_out):
    exchange = Exchange(
        receivers, {"number": "i4", "extreme": "i8", "pair": ("u8", 2)}, fan_out
    )

    def send_records(batch):
        for sender in batch["id"].to_pylist():
            numbers = np.arange(sender * sender, (sender + 1) * sender)
            extremes = np.array(INT64_BOUNDS)[numbers % 2]
            pairs = numbers[:, None] + [1, 2]
            receiver_ids = numbers % receivers
            yield exchange.send(
                sender, receiver_ids, number=numbers, extreme=extremes, pair=pairs
            )

    def format_records(receiver, records):
        rows = zip(*(records[name].tolist() for name in ("number", "extreme", "pair")))
        yield {"receiver": [receiver], "records": [str(sorted(rows))]}

    messages_df = map_batches(
        spark.range(30, numPartitions=3), send_records, MESSAGE_SCHEMA
    )
    received_df = exchange.receive(
        messages_df, format_records, "receiver long, records string"
    )
    numbers = (
        n for sender in range(30) for n in range(sender * sender, (sender + 1) * sender)
    )
    sent = [(n, INT64_BOUNDS[n % 2], [n + 1, n + 2]) for n in numbers]
    expected = (
        (receiver, str([r for r in sent if r[0] % receivers == receiver]))
        for receiver in range(receivers)
    )
    assert collect_multiset(received_df, "receiver", "records") == Counter(expected)


@pytest.mark.parametrize("receivers", [512, 513, 10**5, 10**7])
def test_messages_per_sender_are_bounded_regardless_of_receiver_count(receivers):
    receiver_ids = np.random.default_rng(0).integers(receivers, size=100_000)
    assert (
        len(
            Exchange(receivers, {"value": "i8"}).send(
                0, receiver_ids, value=receiver_ids
            )["content"]
        )
        <= 512
    )


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan_out"):
        Exchange(4, {}, fan_out=1)
