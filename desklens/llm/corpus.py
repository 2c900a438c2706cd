"""Input schema and row keys shared by the corpus operators.

A corpus has an integer ``doc_id`` and a string ``text``. Operators select these two columns first,
so other columns may have any name. Null text is treated as an empty string. A null id sorts last
and stays null in the output. Ids need not be unique: a row's *key* combines its id with a hash of
its content, so only duplicate rows share a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    nullif,
    struct,
    to_json,
    xxhash64,
)

MAX_ID = 2**63 - 1
KEY_TYPE = "struct<id: bigint, variant: bigint>"


def row_key(row_id: Column, *content: Column) -> Column:
    """Build a key that sorts by id, nulls last, with a content hash to distinguish equal ids."""
    sort_id = coalesce(row_id.cast("long"), lit(MAX_ID))
    return struct(sort_id.alias("id"), xxhash64(*content).alias("variant"))


def id_from_key(key: Column) -> Column:
    """Extract the original id from a key built by ``row_key``."""
    return nullif(key["id"], lit(MAX_ID))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build a row key from ``doc_id`` and ``text``."""
    return row_key(col("doc_id"), text_or_empty())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_key``, ``doc_id`` and ``text`` for every row."""
    return docs.select(
        document_key().alias("doc_key"),
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
    )


def select_distinct_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_key`` and ``text`` once per key, dropping duplicates before the shuffle."""
    keyed = docs.select(
        _typed_document_key().alias("doc_key"), text_or_empty().alias("text")
    )
    return keyed.dropDuplicates(["doc_key"])


def deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``doc_key`` in ``keys``.

    Rows with the same id and text are duplicates. If their other columns differ, the row whose
    JSON representation of them sorts first is kept, so task retries are deterministic.
    """
    keyed = docs.select(
        _typed_document_key().alias("doc_key"), struct("*").alias("row")
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    deduplicated = keyed.groupBy("doc_key").agg(min_by("row", tiebreaker).alias("row"))
    return deduplicated.join(keys.select("doc_key"), "doc_key", "left_semi").select(
        "row.*"
    )


def _typed_document_key() -> Column:
    # Stored keys have nullable fields. Cast now, as an implicit cast in a join reshuffles the texts.
    return document_key().cast(KEY_TYPE)
