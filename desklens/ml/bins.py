"""Bin sparse feature vectors into blocks compact enough to be scanned once per tree level.

Features are non-negative, so implicit zeros fall in bin 0, which is never stored.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, sequence, size, unwrap_udt

from desklens.shipping import ship_library

# Approximate sample size for computing bin edges. Size and seed match MLlib's trees with seed 42.
_SAMPLE_ROWS, _SAMPLE_SEED = 10_000, 444_206_279

_BLOCK_ROWS = 2**16
_BLOCK_DTYPES = {
    "rows": np.uint16,
    "starts": np.int32,
    "signs": np.int8,
    "weights": np.float64,
    "stopping": np.bool_,
}


class BinnedBlock(NamedTuple):
    """A block of binned rows, with -1/+1 labels in ``signs``. A *cell* is a (feature, bin) pair.

    ``rows`` holds row indices grouped by cell, and ``starts`` holds each cell's offset into it.
    """

    rows: np.ndarray
    starts: np.ndarray
    signs: np.ndarray
    weights: np.ndarray
    stopping: np.ndarray

    @classmethod
    def unpack(cls, packed: Mapping[str, bytes]) -> BinnedBlock:
        """Deserialize a block from one row of ``build_binned_blocks`` output."""
        return cls(
            **{
                name: np.frombuffer(packed[name], dtype)
                for name, dtype in _BLOCK_DTYPES.items()
            }
        )


def compute_bin_edges(vectors_df: DataFrame, max_bins: int) -> np.ndarray:
    """Return each feature's inclusive upper bin edges, infinite from the last used bin onward."""
    vector = unwrap_udt("features")
    max_size = F.max(coalesce(vector["size"], size(vector["values"])))
    n_rows, total_weight, n_features = vectors_df.agg(
        count("*"), F.sum("weight"), max_size
    ).first()
    fraction = min(max(_SAMPLE_ROWS, max_bins**2) / n_rows, 1.0)
    sample = _entries(
        vectors_df if fraction == 1 else _sample_rows(vectors_df, fraction)
    ).toArrow()
    row_indices, feature_indices, values = _flatten_entries(sample)
    weights = sample["weight"].to_numpy()[row_indices]

    bin_edges = np.full((n_features, max_bins), np.inf)
    for feature in np.unique(feature_indices):
        mask = feature_indices == feature
        edges = _weighted_quantile_edges(
            values[mask], weights[mask], fraction * total_weight, min(max_bins, n_rows)
        )
        bin_edges[feature, : len(edges)] = edges
    return bin_edges


def build_binned_blocks(vectors_df: DataFrame, bin_edges: np.ndarray) -> DataFrame:
    """Bin ``features`` and pack them into blocks with ``label``, ``weight`` and ``stopping``."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                block = _build_block(
                    batch.slice(start, _BLOCK_ROWS), bin_edges
                )._asdict()
                packed = {
                    name: [block[name].astype(dtype).tobytes()]
                    for name, dtype in _BLOCK_DTYPES.items()
                }
                yield pa.record_batch(packed)

    ship_library(vectors_df.sparkSession)
    return _entries(vectors_df).mapInArrow(
        pack_blocks, ", ".join(f"{name} binary" for name in _BLOCK_DTYPES)
    )


def _sample_rows(df: DataFrame, fraction: float) -> DataFrame:
    """Sample the same rows as MLlib, which requires the JVM's RDD sampler."""
    spark = df.sparkSession
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, _SAMPLE_SEED)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _entries(vectors_df: DataFrame) -> DataFrame:
    vector = unwrap_udt("features")
    indices = coalesce(vector["indices"], sequence(lit(0), size(vector["values"]) - 1))
    return vectors_df.withColumns(
        {"indices": indices, "values": vector["values"]}
    ).drop("features")


def _flatten_entries(entries: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    sizes = pc.list_value_length(entries["indices"]).to_numpy()
    flattened = (
        pc.list_flatten(entries[name]).to_numpy() for name in ("indices", "values")
    )
    return np.repeat(np.arange(len(entries)), sizes), *flattened


def _weighted_quantile_edges(
    values: np.ndarray, weights: np.ndarray, total_weight: float, n_bins: int
) -> np.ndarray:
    """Return edges for bins of similar weight. Any shortfall from ``total_weight`` counts as zeros."""
    zero_weight = total_weight - weights.sum()
    if zero_weight > 1e-9 * total_weight:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct_values, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse, weights).cumsum().tolist()
    edge_indices, target = [], total_weight / n_bins
    for i in range(len(midpoints)):
        if abs(cumulative_weights[i] - target) < abs(
            cumulative_weights[i + 1] - target
        ):
            edge_indices.append(i)
            target += total_weight / n_bins
    return midpoints[edge_indices[: n_bins - 1]]


def _build_block(entries: pa.RecordBatch, bin_edges: np.ndarray) -> BinnedBlock:
    row_indices, feature_indices, values = _flatten_entries(entries)
    bin_ids = sum(values > edges.take(feature_indices) for edges in bin_edges.T)
    nonzero = np.flatnonzero(bin_ids)
    cells = (feature_indices * bin_edges.shape[1] + bin_ids)[nonzero].astype(
        np.min_scalar_type(bin_edges.size)
    )
    return BinnedBlock(
        rows=row_indices[nonzero[np.argsort(cells, kind="stable")]],
        starts=np.append(0, np.bincount(cells, minlength=bin_edges.size).cumsum()),
        signs=2 * entries["label"].to_numpy() - 1,
        weights=entries["weight"].to_numpy(),
        stopping=entries["stopping"].to_numpy(zero_copy_only=False),
    )
