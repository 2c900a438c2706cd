"""Pack lexically related documents into training sequences.

Documents are partitioned into shards of bounded size. Each shard is part of a BM25 index weighted
by corpus-wide statistics. A window starts with a seed document and is filled with the seed's
top-scoring unused neighbours across all shards. The document that overflows is split, and its
remainder seeds a later window. Every seed is compared with every unused document, so the cost is
quadratic in the corpus size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    floor,
    greatest,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from desklens.llm.arrays import sizes_to_offsets, find_run_bounds
from desklens.llm.bm25 import CorpusStatistics, count_terms
from desklens.llm.corpus import KEY_TYPE, select_keyed_texts
from desklens.llm.groups import explode_repeats
from desklens.llm.retrieval import ShardedIndex, unpack_arrays
from desklens.llm.tasks import Columns, map_batches, map_groups, split_batch, store
from desklens.llm.windows import SEARCH_SEEDS, Piece, fill_windows
from desklens.llm.word_tokens import load_tokenizer
from desklens.sources.scratch import scratch_path

SHARD_TOKENS = 2**20

_SHARD_DOCUMENTS = 2048
# Duplicates of a row stay co-located as long as they take up at most this fraction of a shard.
_REPEATS_FRACTION = 1 / 16
_TEXT_SUB_BATCH_BYTES = 32 * 1024**2
_ID_SUB_BATCH_BYTES = 512 * 1024
_PLACEMENT_BATCH_SIZE = 2**16
# One ``Piece``. Once stored, it references its document by position within the shard.
_PLACEMENT_DTYPE = np.dtype((np.int64, 5))
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike[str],
    end_id: int,
    window: int = 2048,
    shard_tokens: int = SHARD_TOKENS,
    search_seeds: int = SEARCH_SEEDS,
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into sequences of ``window`` ids.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``,
    ``doc_tokens``, ``sequence_id`` (zero-based, in fill order), ``offset`` within the
    sequence, and ``ids`` as little-endian unsigned 32-bit integers. Every sequence but the last is
    full, unless a window longer than 2,048 ids reaches the limit of 2,048 documents first.

    The index is searched in batches of up to ``search_seeds`` seeds. This affects which documents
    become seeds, but not the scope of the neighbour search. When few unused documents remain, the
    remainders of split documents also become neighbour candidates.

    A null or empty text produces only ``end_id``, and a long text spans as many sequences as
    needed. Every row is packed, including duplicates and rows with a null id. Ties are broken by
    lowest shard, then lowest id, so the result is independent of input partitioning. Empty input
    produces empty output.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(tokenizer_json)
    if min(window, shard_tokens, search_seeds) < 1 or not 0 <= end_id < tokenizer.size:
        raise ValueError(
            "sizes must be at least 1, and end_id must be an id of the tokenizer"
        )

    tokenized_df = store(
        _tokenize_documents(docs, sc.broadcast(tokenizer_json), end_id)
    )
    corpus_stats = _compute_corpus_statistics(
        tokenized_df, tokenizer.dtype, tokenizer.size
    )
    sharded_df = _assign_shards(tokenized_df, shard_tokens)
    index = ShardedIndex(sharded_df, corpus_stats, tokenizer.dtype)
    placements_df = _write_placements(
        docs.sparkSession, index, fill_windows(index, window, search_seeds)
    )
    combined_df = sharded_df.unionByName(placements_df, allowMissingColumns=True)
    slice_tokens = partial(_slice_shard_tokens, dtype=tokenizer.dtype)
    return map_groups(
        combined_df, ["shard"], slice_tokens, _PIECES_SCHEMA, ["placements", "doc_key"]
    )


def build_padded_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``sequence_id``, ``n_tokens`` and ``ids`` padded to ``window``."""
    sorted_piece_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    ids = aggregate(sorted_piece_ids, lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: Broadcast, end_id: int
) -> DataFrame:
    """Tokenize each row into packed ``ids``, using its minimum term hash as its ``topic``."""

    def tokenize(batch: pa.RecordBatch) -> Iterator[Columns]:
        tokenizer = load_tokenizer(tokenizer_json.value)
        term_hashes = (
            np.random.default_rng(0).permutation(tokenizer.size).astype(np.int32)
        )
        term_hashes[end_id] = tokenizer.size
        end_bytes = np.array([end_id], tokenizer.dtype).tobytes()
        for rows in split_batch(batch, "text", _TEXT_SUB_BATCH_BYTES):
            packed = [ids.as_py() + end_bytes for ids in tokenizer.encode(rows["text"])]
            documents = [np.frombuffer(ids, tokenizer.dtype) for ids in packed]
            yield {
                "doc_key": rows["doc_key"],
                "doc_id": rows["doc_id"],
                "n_tokens": [len(ids) for ids in documents],
                "topic": [term_hashes.take(ids).min() for ids in documents],
                "ids": packed,
            }

    schema = f"doc_key {KEY_TYPE}, doc_id long, n_tokens long, topic int, ids binary"
    return map_batches(select_keyed_texts(docs), tokenize, schema)


def _compute_corpus_statistics(
    tokenized_df: DataFrame, dtype: np.dtype, vocabulary: int
) -> CorpusStatistics:
    def count_doc_freqs(batch: pa.RecordBatch) -> Iterator[Columns]:
        batch_freqs = np.zeros(vocabulary, np.int64)
        for rows in split_batch(batch, "ids", _ID_SUB_BATCH_BYTES):
            _, terms, _ = count_terms(unpack_arrays(rows["ids"], dtype), vocabulary)
            batch_freqs += np.bincount(terms, minlength=vocabulary)
        yield {
            "term": np.flatnonzero(batch_freqs),
            "holders": batch_freqs[batch_freqs > 0],
        }

    counts_df = map_batches(
        tokenized_df.select("ids"), count_doc_freqs, "term long, holders long"
    )
    totals = counts_df.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    doc_freqs = np.zeros(vocabulary, np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    n_docs, n_tokens = tokenized_df.agg(count("*"), F.sum("n_tokens")).first()
    return CorpusStatistics.of(doc_freqs, n_docs, n_tokens or 0)


def _assign_shards(tokenized_df: DataFrame, shard_tokens: int) -> DataFrame:
    """Split consecutive topic ranges into equal-width shards, so a hot topic spans many shards.

    The number of topics is at most the vocabulary size, which bounds the broadcast. A row's key is
    hashed to a position within its topic. Where duplicates would skew a shard, the key is salted
    so that each duplicate is positioned independently.
    """
    weight = greatest("n_tokens", lit(shard_tokens // _SHARD_DOCUMENTS))
    is_skewed_key = F.sum(weight) - F.max(weight) > _REPEATS_FRACTION * shard_tokens
    topics = (
        tokenized_df.groupBy("topic", "doc_key")
        .agg(F.sum(weight).alias("width"), is_skewed_key.alias("crowded"))
        .groupBy("topic")
        .agg(F.sum("width").alias("width"), bool_or("crowded").alias("crowded"))
        .toArrow()
        .sort_by("topic")
    )
    topic_ranges = topics.append_column(
        "origin", [sizes_to_offsets(topics["width"].to_numpy())[:-1]]
    )
    is_skewed_topic = col("topic").isin(
        topics["topic"].filter(topics["crowded"]).to_pylist()
    )
    duplicate_counts_df = (
        tokenized_df.filter(is_skewed_topic).groupBy(tokenized_df.columns).count()
    )
    salted_df = explode_repeats(
        duplicate_counts_df.withColumnRenamed("count", "repeats"), "doc_key"
    )
    position = col("origin") + pmod(xxhash64("doc_key", "repeat"), "width")
    return (
        tokenized_df.filter(~is_skewed_topic)
        .unionByName(salted_df, allowMissingColumns=True)
        .join(
            broadcast(tokenized_df.sparkSession.createDataFrame(topic_ranges)), "topic"
        )
        .withColumn("shard", floor(position / shard_tokens))
        .select("shard", "doc_key", "doc_id", "ids")
    )


def _write_placements(
    spark: SparkSession, index: ShardedIndex, pieces: Iterator[Piece]
) -> DataFrame:
    """Write the pieces to a scratch table, in batches to bound memory use, and return the table.

    Each batch has one packed row per shard, since local rows have a high memory overhead in Spark.
    """
    path = scratch_path(spark, "placements")
    while True:
        batch = np.fromiter(islice(pieces, _PLACEMENT_BATCH_SIZE), _PLACEMENT_DTYPE)
        batch = batch[np.argsort(batch[:, 0], kind="stable")]
        shards, batch[:, 0] = index.locate(batch[:, 0])
        bounds = find_run_bounds(shards)
        packed = [batch[start:end].tobytes() for start, end in pairwise(bounds)]
        columns = {
            "shard": shards[bounds[:-1]],
            "placements": pa.array(packed, pa.binary()),
        }
        spark.createDataFrame(pa.table(columns)).write.mode("append").parquet(path)
        if len(batch) < _PLACEMENT_BATCH_SIZE:
            return spark.read.parquet(path)


def _slice_shard_tokens(
    batch: pa.RecordBatch, shards: list[slice], dtype: np.dtype
) -> Iterator[Columns]:
    """Slice out the token ids for each placement.

    Within a shard, document rows have null ``placements`` and sort first.
    """
    for shard in shards:
        rows = batch[shard]
        n_docs = rows["placements"].null_count
        documents = unpack_arrays(rows["ids"][:n_docs], dtype)
        pieces = np.concatenate(
            unpack_arrays(rows["placements"][n_docs:], _PLACEMENT_DTYPE)
        )
        positions, starts, lengths, sequence_ids, offsets = pieces.T
        yield {
            "doc_id": rows["doc_id"].take(positions),
            "start": starts,
            "length": lengths,
            "doc_tokens": [len(documents[position]) for position in positions],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "ids": [
                documents[position][start : start + length].astype("<u4").tobytes()
                for position, start, length in zip(positions, starts, lengths)
            ],
        }
