"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key",
    "kept",
    "keep_id",
    "leader",
    "block",
    "node",
    "root",
    "group",
    "spans",
    "ids",
    "words",
    "score",
    "lang_pred",
    "start",
    "shard",
    "_salt",
    "dotted.name",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "naïve café 東京 😀 no break \x00 nul \x1c separator"),
    (9007, "a repeated row " * 12),
    (9007, "a repeated row " * 12),
    (9008, "the first text under one id " * 6),
    (9008, "the second text under that id " * 6),
    (None, "a repeated row " * 12),
    (None, "a text without an id " * 8),
    (None, None),
    (-5, "the second text under that id " * 6),
]


def make_corpus_df(spark, rows, partitions=3):
    """Build a corpus DataFrame from ``(id, text[, lang])`` rows, adding ``CONFLICTING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        partitions
    )


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_overlapping_docs(
    seed: int, num_docs: int = 60, vocabulary: int = 50
) -> list[tuple[int, str]]:
    """Generate documents that share substrings, with ids in random order."""
    rng = random.Random(seed)
    texts = [random_text(rng, 80, vocabulary)]
    while len(texts) < num_docs:
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        substring = source[start : start + rng.choice([20, 49, 50, 51, 70, 400])]
        padding = [random_text(rng, rng.randrange(25), vocabulary) for _ in range(2)]
        texts.append(
            rng.choice([" ", "\n", "é"]).join([padding[0], substring, padding[1]])
        )
    return list(zip(rng.sample(range(1000), num_docs), texts))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rank(doc_id: int | None) -> float:
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id


def collect_multiset(df, *columns) -> Counter:
    """Collect the given columns as a multiset of tuples, ignoring row order."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def connected_component_ids(ids, edges) -> list:
    """Return the smallest id in each node's connected component. ``edges`` index into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min((ids[node] for node in component), key=rank) for component in components
    ]
